"""Classify a wrapper's text slots as article content or boilerplate, using statistics across its pages."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from rimelake.llm.wrappers import Term

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion footer gdpr header hidden
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

# Text content elements, as opposed to layout containers.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# A slot is template text if its distinct texts appear on at least this many pages on average.
_PAGES_PER_TEXT = 3

# Minimum share of the prose an element needs to be the article root, without and with the title.
_MAIN_CONTENT_RATIO = 0.6
_TITLED_CONTENT_RATIO = 0.25


@dataclass(frozen=True, eq=False)
class Slot:
    """A slot's path in a layout and its statistics for a host, such as characters per page and distinct text count."""

    path: tuple[Term, ...]
    pages: float
    characters: float
    is_links: bool
    texts: int
    is_record: bool

    @property
    def pages_per_text(self) -> float:
        return self.pages / self.texts

    @property
    def is_template(self) -> bool:
        return self.pages_per_text >= _PAGES_PER_TEXT

    @property
    def is_title(self) -> bool:
        return self.is_within("h1") and not self.is_template

    @property
    def prose(self) -> float:
        """Character count, discounted heavily for links and template text, and less for records such as comments."""
        if self.is_template or self.is_links:
            return 0.05 * self.characters
        return 0.3 * self.characters if self.is_record else self.characters

    def is_within(self, *tags: str) -> bool:
        return any(element.tag in tags for element in self.path)


def is_in_repeated_record(path: Sequence[Term]) -> bool:
    """Return whether the slot at `path` is part of a repeated record, such as a comment."""
    return any(
        element.repeated and element.tag in ("div", "li", "tr") for element in path[:-1]
    )


def discount_duplicate_pages(slots: Sequence[Slot]) -> Sequence[Slot]:
    """Scale down page counts so that articles duplicated across pages are not mistaken for template text.

    The duplication factor is estimated from the slot with the most distinct prose.
    """
    prose_slots = [slot for slot in _remove_boilerplate(slots) if not slot.is_links]
    main_slot = max(
        prose_slots, key=lambda slot: slot.texts * slot.characters, default=None
    )
    if main_slot is None or main_slot.texts == 1 or not main_slot.is_template:
        return slots
    return [
        replace(slot, pages=slot.pages / main_slot.pages_per_text) for slot in slots
    ]


def select_article_slots(slots: Sequence[Slot]) -> set[Slot]:
    """Return the slots of a page that belong to its article.

    Marked boilerplate is removed first. The root is then the `article` element with the most prose, or
    else the innermost element that holds most of the prose, or the title and a sufficient share. Nested
    articles under the root are dropped as comments. Link lists and template text are also dropped,
    unless they are plain body text of an `article`.
    """
    slots = _remove_boilerplate(slots)
    if not slots:
        return set()
    root = _find_article_root(slots)
    candidates = [slot for slot in slots if root in slot.path]
    # Template text cannot be identified when all pages contain the same article.
    pages_differ = sum(
        slot.characters for slot in candidates if not slot.is_template
    ) > 0.2 * sum(slot.characters for slot in candidates)

    def is_article_content(slot: Slot) -> bool:
        subpath = slot.path[slot.path.index(root) + 1 :]
        if root.tag == "article" and any(term.tag == "article" for term in subpath):
            return False
        is_plain = root.tag == "article" and all(
            " " not in term.label and term.tag != "div" for term in subpath
        )
        return is_plain or not (
            slot.is_links
            and not slot.is_within(*_HEADINGS)
            or slot.is_template
            and pages_differ
        )

    selected = set(filter(is_article_content, candidates))
    if not any(slot.is_within("h1") for slot in selected):
        preceding_slots = slots[: slots.index(candidates[0])]
        titles = [
            slot for slot in preceding_slots if slot.is_title and not slot.is_links
        ]
        selected.update(titles[-1:])
    return selected


def _remove_boilerplate(slots: Sequence[Slot]) -> list[Slot]:
    """Drop boilerplate slots, ignoring markers on the article's containers, such as <div class="with-sidebar">."""
    prose = _count_prose_by_element(slots)
    containers = set()
    threshold = max(prose.values(), default=0) / 2
    for slot in slots:
        tags = [element.tag for element in slot.path]
        for depth, tag in enumerate(tags, start=1):
            if tag in ("body", "main"):
                containers.update(slot.path[:depth])
        if "h1" in tags:
            containers.update(
                term
                for term in slot.path
                if prose[term] > threshold and term.tag in ("article", "div", "form")
            )

    def is_boilerplate(slot: Slot) -> bool:
        is_article_heading = slot.is_within("article", "main") and slot.is_within(
            *_HEADINGS
        )
        is_content_heading = is_article_heading or slot.is_title and slot.texts > 1
        for element in slot.path:
            tag, *words = element.label.split()
            markers = _BOILERPLATE_TAGS & {tag} | _BOILERPLATE_WORDS.intersection(words)
            if element not in containers and (
                markers - {"header"} if is_content_heading else markers
            ):
                return True
        return False

    return [slot for slot in slots if not is_boilerplate(slot)]


def _find_article_root(slots: Sequence[Slot]) -> Term:
    prose = _count_prose_by_element(slots)
    body_prose = _count_prose_by_element(
        [slot for slot in slots if not slot.is_within(*_HEADINGS)]
    )
    title_ancestors = {
        element for slot in slots if slot.is_title for element in slot.path
    }
    if articles := [element for element in prose if element.tag == "article"]:
        best_article = max(
            articles, key=lambda article: (article in title_ancestors, prose[article])
        )
        if best_article in title_ancestors or prose[best_article] >= (
            1 - _MAIN_CONTENT_RATIO
        ) * max(prose.values()):
            return best_article

    root = next(
        (element for element in prose if element.tag == "main"), slots[0].path[0]
    )
    while True:
        paths = [
            slot.path[slot.path.index(root) + 1 :]
            for slot in slots
            if root in slot.path
        ]
        children = list(dict.fromkeys(path[0] for path in paths if path))
        preferred = [
            child
            for child in children
            if child in title_ancestors
            and body_prose[child] >= _TITLED_CONTENT_RATIO * prose[root]
        ]
        best_child = max(preferred or children, key=prose.get, default=None)
        paragraph_prose = sum(prose[child] for child in children if child.label == "p")
        if (
            best_child is None
            or best_child.tag in _TEXT_TAGS
            or paragraph_prose > 0.05 * prose[root]
        ):
            return root
        has_similar_siblings = (
            best_child.label not in ("div", "td", "tr")
            and sum(c.label == best_child.label for c in children) > 1
        )
        if (
            has_similar_siblings
            or not preferred
            and prose[best_child] < _MAIN_CONTENT_RATIO * prose[root]
        ):
            return root
        root = best_child


def _count_prose_by_element(slots: Sequence[Slot]) -> Counter[Term]:
    prose: Counter[Term] = Counter()
    for slot in slots:
        for element in slot.path:
            prose[element] += slot.prose
    return prose
