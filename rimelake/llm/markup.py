"""Tokenize HTML into a balanced stream of start tags, text blocks and end tags."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Elements that start a new text block. All others, except custom elements, are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section select summary table
    tbody td tfoot th thead tr ul""".split()
)

# Elements whose content is not readable page text.
_SKIPPED_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
)

# Optional end tags: maps a start tag to the open elements it implicitly closes. Any block-level tag closes <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead"),
}

# As in browsers, elements beyond a maximum depth are flattened into their ancestor. Their text is preserved.
_MAX_DEPTH = 60

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    link_characters: int


# A str is a start tag's label: the tag name, then the words of its class, id and role.
# None closes the innermost open element.
Token = str | Block | None


def tokenize_html(page: str) -> Iterator[Token]:
    """Yield the tokens of a page, inserting missing end tags and ignoring unmatched ones.

    Text blocks are decoded, trimmed and never empty.
    """
    open_tags: list[str] = []
    for block, is_end, tag, attributes in _iter_blocks_and_tags(page):
        if block.text:
            yield block
        depth = len(open_tags)
        if not is_end:
            while depth and open_tags[depth - 1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                depth -= 1
        elif not tag:
            depth = 0
        elif tag in (innermost_tags := open_tags[: -_MAX_DEPTH - 1 : -1]):
            depth -= innermost_tags.index(tag) + 1
        yield from [None] * (min(len(open_tags), _MAX_DEPTH) - depth)
        del open_tags[depth:]
        if not is_end and tag != "hr":
            open_tags.append(tag)
            if depth < _MAX_DEPTH:
                yield _build_tag_label(tag, attributes) if attributes else tag


def _iter_blocks_and_tags(page: str) -> Iterator[tuple[Block, bool, str, str]]:
    """Yield each block-level tag with its preceding text. An end tag with an empty name marks the end of input."""
    parts = []
    link_chars = 0
    in_link = False
    position = 0
    while True:
        match = _MARKUP_PATTERN.search(page, position)
        if text := page[position : match.start() if match else None]:
            parts.append(html.unescape(text))
            link_chars += len(parts[-1].strip()) if in_link else 0
        slash, tag, attributes = match.groups("") if match else ("/", "", "")
        tag = tag.lower()
        position = match.end() if match else len(page)
        if not match or tag in _BLOCK_TAGS or "-" in tag:
            text = " ".join("".join(parts).split())
            yield Block(text, min(link_chars, len(text))), bool(slash), tag, attributes
            parts = []
            link_chars = 0
            in_link = in_link and not slash
            if not match:
                return
        elif tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif tag == "br":
            parts.append(" ")
        elif tag in _END_TAG_PATTERNS and not slash and not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(page, position).end()


def _build_tag_label(tag: str, attributes: str) -> str:
    words = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(word.lower() for word in _NAME_WORD_PATTERN.findall(value))
        elif (
            name == "hidden" or name == "style" and _DISPLAY_NONE_PATTERN.search(value)
        ):
            words.add("hidden")
    return " ".join([tag, *sorted(words)])
