"""Wrapper induction: infer union-free regular expressions over HTML tokens by alignment (Crescenzi et al., 2001).

A wrapper is a sequence of terms. Each term is an element containing another sequence, a group of terms,
or a text or link slot, and may be optional or repeated. There is no alternation. A single page is
also a wrapper, and aligning it with another yields a minimal generalisation that matches both.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from rimelake.llm.markup import Block, Token

TEXT = "#text"
LINKS = "#links"
GROUP = "#group"
PAGE = "#page"

_MAX_GROUP_LENGTH = 4
_LINK_DENSITY_THRESHOLD = 0.7


@dataclass(eq=False)
class Term:
    """A wrapper node. `fills` lists a text slot's matches, and `form` is its structural signature at creation."""

    label: str
    body: list[Term] = field(default_factory=list)
    fills: list = field(default_factory=list)
    optional: bool = False
    repeated: bool = False

    def __post_init__(self):
        self.form = (self.label, *[term.form for term in self.body])

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    def absorb(self, other: Term) -> None:
        """Merge `other` into this term, generalising it to match both. The labels must be equal."""
        self.fills += other.fills
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.body or other.body:
            self.body = _align_terms(self.body, other.body)

    def slots(
        self, path: tuple[Term, ...] = ()
    ) -> Iterator[tuple[Term, tuple[Term, ...]]]:
        """Yield each text slot in order with its ancestor elements, outermost first."""
        if self.label in (TEXT, LINKS):
            yield self, path
        for term in self.body:
            yield from term.slots(
                path if self.label.startswith(GROUP) else (*path, self)
            )

    def __str__(self) -> str:
        inner = "".join(map(str, self.body))
        pattern = (
            (inner or self.label)
            if self.label.startswith("#")
            else f"<{self.label}>{inner}</{self.tag}>"
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({pattern}){quantifier}" if quantifier else pattern


def build_page_wrapper(tokens: Iterable[Token]) -> tuple[Term, list[Block]]:
    """Return a page's wrapper and text blocks. Slots hold block indexes, and elements without text are omitted."""
    blocks: list[Block] = []
    stack: list[tuple[str, list[Term]]] = [(PAGE, [])]
    for token in tokens:
        if token is None:
            label, body = stack.pop()
            if body:
                stack[-1][1].append(Term(label, _collapse_tandem_repeats(body)))
        elif isinstance(token, str):
            stack.append((token, []))
        else:
            is_links = token.link_characters > _LINK_DENSITY_THRESHOLD * len(token.text)
            stack[-1][1].append(Term(LINKS if is_links else TEXT, fills=[len(blocks)]))
            blocks.append(token)
    return Term(PAGE, _collapse_tandem_repeats(stack[0][1])), blocks


def dumps(term: Term) -> str:
    def encode_term(node: Term) -> list:
        return [
            node.label,
            int(node.optional),
            int(node.repeated),
            *map(encode_term, node.body),
        ]

    return json.dumps(encode_term(term))


def loads(text: str) -> Term:
    def decode_term(label: str, optional: int, repeated: int, *body: list) -> Term:
        return Term(
            label,
            [decode_term(*child) for child in body],
            [],
            bool(optional),
            bool(repeated),
        )

    return decode_term(*json.loads(text))


def _collapse_tandem_repeats(terms: list[Term]) -> list[Term]:
    """Collapse adjacent term sequences with the same structure into one repeated term."""
    width = 1
    while width <= _MAX_GROUP_LENGTH and 2 * width <= len(terms):
        forms = [term.form for term in terms]
        collapsed = []
        start = 0
        while start < len(terms):
            stop = start + width
            while forms[start : start + width] == forms[stop : stop + width]:
                stop += width
            is_repeat = stop > start + width
            collapsed.append(
                _build_repeated_term(terms[start:stop], width)
                if is_repeat
                else terms[start]
            )
            start = stop if is_repeat else start + 1
        terms, width = collapsed, width + 1
    return terms


def _build_repeated_term(terms: list[Term], width: int) -> Term:
    if width > 1:
        label = " ".join([GROUP, *(term.label for term in terms[:width])])
        terms = [
            Term(label, terms[start : start + width])
            for start in range(0, len(terms), width)
        ]
    for repetition in terms[1:]:
        terms[0].absorb(repetition)
    terms[0].repeated = True
    return terms[0]


def _align_terms(left: list[Term], right: list[Term]) -> list[Term]:
    """Align two sequences. A mismatch becomes a repetition if either side has a matching group, else optional."""
    if [term.label for term in left] == [term.label for term in right]:
        for left_term, right_term in zip(left, right):
            left_term.absorb(right_term)
        return left
    groups = (term for term in (*left, *right) if term.label.startswith(GROUP))
    for labels in dict.fromkeys(
        tuple(child.label for child in group.body) for group in groups
    ):
        left, right = _group_term_runs(left, labels), _group_term_runs(right, labels)
    return _match_terms(left, right, ["form", "label"])


def _group_term_runs(terms: list[Term], pattern: tuple[str, ...]) -> list[Term]:
    labels = tuple(term.label for term in terms)
    grouped = []
    start = 0
    while start < len(terms):
        stop = start
        while labels[stop : stop + len(pattern)] == pattern:
            stop += len(pattern)
        grouped.append(
            _build_repeated_term(terms[start:stop], len(pattern))
            if stop > start
            else terms[start]
        )
        start = max(stop, start + 1)
    return grouped


def _match_terms(left: list[Term], right: list[Term], keys: list[str]) -> list[Term]:
    """Match terms in order on the first key, falling back to the next key in gaps. Unmatched terms become optional."""
    if not (keys and left and right):
        for term in (*left, *right):
            term.optional = True
        return left + right
    merged = []
    key_sequences = (
        [getattr(term, keys[0]) for term in side] for side in (left, right)
    )
    for opcode, left_start, left_stop, right_start, right_stop in SequenceMatcher(
        None, *key_sequences
    ).get_opcodes():
        left_span = left[left_start:left_stop]
        right_span = right[right_start:right_stop]
        merged += (
            _align_terms(left_span, right_span)
            if opcode == "equal"
            else _match_terms(left_span, right_span, keys[1:])
        )
    return merged
