"""Vectorized byte-level BPE for batches of texts."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from rimelake.llm.ragged import (
    binary_array,
    distinct,
    to_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)

_LETTER, _DIGIT, _OTHER, _SPACE, _UNSEEN = range(5)
_FIRST_MERGED_SYMBOL = 512
_NO_MERGE = np.iinfo(np.int32).max

# Suffixes that form a pre-token with a preceding apostrophe in the byte-level split pattern.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class MergeTable:
    """Lookup tables for BPE merges.

    Symbols 0 to 255 are bytes, the next 256 are end-of-word bytes, and the rest are merges in rank order.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    first_ranks: np.ndarray
    can_adjoin: np.ndarray
    ids: np.ndarray
    marks_word_ends: bool

    @staticmethod
    def of(config: dict) -> MergeTable:
        """Build the table from a parsed tokenizer file. Raise ValueError if the model cannot be merged correctly."""
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("The tokenizer's model is not plain BPE.")
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        symbols = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        if word_suffix := model.get("end_of_word_suffix"):
            symbols |= {
                token + word_suffix: 256 + byte for token, byte in symbols.items()
            }
        pairs, can_adjoin = [], np.zeros(256 * 256, bool)
        first_ranks = np.full(_FIRST_MERGED_SYMBOL**2, _NO_MERGE, np.int32)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"Merge {rank} does not build a new token from earlier ones."
                )
            symbols[left + right] = _FIRST_MERGED_SYMBOL + rank
            pairs.append(symbols[left] << 32 | symbols[right])
            can_adjoin[symbols[left[-1]] << 8 | symbols[right[0]]] = True
            if max(symbols[left], symbols[right]) < _FIRST_MERGED_SYMBOL:
                first_ranks[symbols[left] * _FIRST_MERGED_SYMBOL + symbols[right]] = (
                    rank
                )
        ids = np.zeros(_FIRST_MERGED_SYMBOL + len(pairs), "<i4")
        ids[list(symbols.values())] = [model["vocab"][token] for token in symbols]
        order = np.argsort(pairs).astype(np.int32)
        return MergeTable(
            np.array(pairs)[order],
            order,
            first_ranks,
            can_adjoin,
            ids,
            bool(word_suffix),
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indexes = np.minimum(
            np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
        )
        return np.where(
            self.pairs[indexes] == pair_keys, self.ranks[indexes], _NO_MERGE
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty byte sequences, returning the flattened token ids and each sequence's token count.

        Each iteration merges all occurrences of every active sequence's lowest-ranked pair. Ranks are
        recomputed only for pairs adjacent to a merge, and finished sequences are removed from the active set.
        """
        start_offsets = offsets[:-1]
        counts = np.diff(offsets)
        active = np.arange(len(counts))
        lengths = counts.copy()
        symbols = data.astype(np.int32)
        ranks = np.full(len(data), _NO_MERGE, np.int32)
        symbols[offsets[1:] - 1] += 256 * self.marks_word_ends
        ranks[:-1] = self.first_ranks[symbols[:-1] * _FIRST_MERGED_SYMBOL + symbols[1:]]
        output_symbols = np.empty_like(symbols)
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            has_merge = min_ranks != _NO_MERGE
            merge_pos = np.flatnonzero(
                ranks == np.repeat(np.where(has_merge, min_ranks, -1), lengths)
            )
            # When occurrences overlap, as in "aaaa", merge every other one, starting from the left.
            merge_pos = merge_pos[
                concat_ranges(
                    0, np.diff(run_offsets(merge_pos - np.arange(len(merge_pos))))
                )
                % 2
                == 0
            ]
            symbols[merge_pos] = _FIRST_MERGED_SYMBOL + ranks[merge_pos]

            keep_mask = np.repeat(has_merge, lengths)
            output_symbols[
                concat_ranges(start_offsets[active[~has_merge]], lengths[~has_merge])
            ] = symbols[~keep_mask]
            keep_mask[merge_pos + 1] = False
            ranks[merge_pos] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[has_merge]
            lengths = (lengths - np.diff(np.searchsorted(merge_pos, offsets)))[
                has_merge
            ]
            counts[active] = lengths
            is_merged = ranks < 0
            changed_pos = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[changed_pos] = self.rank_of(
                symbols[changed_pos], symbols[changed_pos + 1]
            )
        return self.ids[output_symbols[concat_ranges(start_offsets, counts)]], counts


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


class TokenCounter:
    """Count the tokens in each text, caching character classes by code point."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config) or config["model"].get(
            "end_of_word_suffix"
        ):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer.")
        self._table = MergeTable.of(config)
        self._special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._classes_of(np.arange(256))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. A special token counts as one, and the segments around it are tokenized separately."""
        if not self._special_tokens:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, self._special_tokens))
        )
        offsets = segments.offsets.to_numpy()
        return (
            segment_sums(self._count_ordinary(segments.values), offsets)
            + np.diff(offsets)
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_flat_bytes(texts)
        is_start = self._pre_token_starts(data, offsets)
        # No merge can span two bytes that are never adjacent in a token. Splitting there keeps sequences short.
        is_start[1:-1] |= ~self._table.can_adjoin[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        split_offsets = np.flatnonzero(is_start)
        unique_sequences, inverse_indexes = distinct(binary_array(data, split_offsets))
        _, counts = self._table.encode(*to_flat_bytes(unique_sequences))
        return segment_sums(
            counts[inverse_indexes], np.searchsorted(split_offsets, offsets)
        )

    def _pre_token_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of pre-token starts, with one entry per byte plus one for the end offset.

        A pre-token is a run of one character class. The last whitespace character before non-whitespace
        is split from its run and, if it is a space, becomes the prefix of the next pre-token. An apostrophe
        that starts a pre-token is grouped with any contraction suffix that follows it.
        """
        classes = self._byte_classes(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[data[matches + step] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each UTF-8 byte belongs to."""
        classes = self._classes[data]
        is_multibyte = data >= 0x80
        code_points = np.frombuffer(
            data[is_multibyte].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[is_multibyte] = np.repeat(
            self._classes_of(code_points),
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unicode versions differ on what counts as a letter, so query the tokenizer library and cache the result.
        """
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        for code_point in np.unique(code_points[self._classes[code_points] == _UNSEEN]):
            class_matches = [
                len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1
                for sample in "a1!\n"
            ]
            self._classes[code_point] = (_LETTER, _DIGIT, _OTHER, _SPACE)[
                class_matches.index(True)
            ]
        return self._classes[code_points]
