"""Encode batches of texts to token ids, matching the `tokenizers` library with `add_special_tokens=False`.

The library spends most of its time tracking offsets, and repeats that work for every word. For a
BPE vocabulary with an end-of-word suffix, this module produces the same ids several times faster:
each distinct word is encoded once, and words made of common characters use vectorized merges.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from rimelake.llm.bpe import MergeTable
from rimelake.llm.ragged import (
    binary_array,
    distinct,
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    word_spans,
)

# The normalizer and pre-tokenizer settings expected of an end-of-word BPE tokenizer.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Cyrillic and Han characters that are already in NFC and are stable across Unicode versions.
# '<' is excluded because it may start a special token.
_COMMON_WORD_PATTERN = r"^[!-;=-~\x{A1}-\x{17F}\x{400}-\x{45F}\x{4E00}-\x{9FA5}]+$"

Encoded = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Batch encoder for any tokenizer file. Built where the file is readable, then serialized to tasks."""

    def __init__(self, tokenizer_file: str):
        self._text = Path(tokenizer_file).read_text(encoding="utf-8")
        self._library: Tokenizer | None = None
        config = json.loads(self._text)
        self._merges = MergeTable.of(config) if _is_end_of_word_bpe(config) else None

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids and the token count of each text."""
        if self._merges is None:
            return self._by_library(texts)
        data, offsets = to_flat_bytes(texts)
        starts, lengths, word_offsets = word_spans(data, offsets)
        words_and_separators = binary_array(
            data, np.append(np.column_stack((starts, starts + lengths)), len(data))
        )
        words, inverse_indexes = distinct(
            words_and_separators.take(2 * np.arange(len(starts)))
        )
        words = words.cast(pa.large_string())

        is_common = pc.match_substring_regex(words, _COMMON_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded_parts = zip(
            self._by_arrays(words.filter(is_common)),
            self._by_library(words.filter(~is_common)),
        )
        positions = (
            np.where(
                is_common, np.cumsum(is_common), is_common.sum() + np.cumsum(~is_common)
            )
            - 1
        )
        ids, counts = _gather_encodings(
            tuple(map(np.concatenate, encoded_parts)), positions[inverse_indexes]
        )
        return ids, segment_sums(counts, word_offsets)

    def _by_arrays(self, words: pa.Array) -> Encoded:
        lines, _ = to_flat_bytes(
            pc.binary_join_element_wise(words.cast(pa.string()), "\n", "")
        )
        matches = pa.array(
            regex.findall(
                rf"(?:{_PRE_TOKEN_PATTERN})\n?", lines.tobytes().decode().lower()
            ),
            pa.large_string(),
        )
        is_word_end = pc.ends_with(matches, "\n").to_numpy(zero_copy_only=False)
        pre_tokens, inverse_indexes = distinct(pc.ascii_rtrim(matches, "\n"))
        ids, counts = _gather_encodings(
            self._merges.encode(*to_flat_bytes(pre_tokens)), inverse_indexes
        )
        return ids, segment_sums(counts, np.append(0, np.flatnonzero(is_word_end) + 1))

    def _by_library(self, texts: pa.Array) -> Encoded:
        if self._library is None and len(texts):
            self._library = Tokenizer.from_str(self._text)
            self._library.no_truncation()
            self._library.no_padding()
        ids_per_text = [
            np.array(self._library.encode(text, add_special_tokens=False).ids, "<i4")
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, "<i4"), *ids_per_text]), np.array(
            list(map(len, ids_per_text)), np.int64
        )


def _is_end_of_word_bpe(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and all(
            regex.fullmatch(r"<\S+", token["content"])
            for token in config["added_tokens"]
        )
    )


def _gather_encodings(encoded: Encoded, indexes: np.ndarray) -> Encoded:
    ids, counts = encoded
    return (
        ids[concat_ranges(lengths_to_offsets(counts)[indexes], counts[indexes])],
        counts[indexes],
    )
