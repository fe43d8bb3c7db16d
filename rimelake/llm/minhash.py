"""Word shingles and b-bit MinHash signatures (Li and König, 2010) for batches of texts."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rimelake.llm.ragged import (
    GOLDEN_GAMMA,
    to_flat_bytes,
    lower_ascii,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    segment_sums,
    word_spans,
)

# A pair at the similarity threshold is underestimated by this many standard deviations about once in 100,000.
_NUM_STD_DEVS = 4.5


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit hashes of each text's shingles."""

    hashes: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build the shingle set of each text, after ASCII lowercasing.

        A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
        """
        data, text_offsets = to_flat_bytes(texts)
        starts, lengths, word_offsets = word_spans(data, text_offsets)
        counts = np.diff(word_offsets)
        # Zero-pad between texts so that a short text still forms a full shingle.
        padded_starts = word_offsets[:-1] + shingle_size * np.arange(len(counts))
        word_hashes = np.zeros(
            len(starts) + shingle_size * (len(counts) + 1), np.uint64
        )
        word_hashes[concat_ranges(padded_starts, counts)] = hash_spans(
            lower_ascii(data), starts, lengths
        )
        rolling_hashes = word_hashes
        for step in range(1, shingle_size):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + word_hashes[step:]

        counts = np.where(counts > 0, np.maximum(counts - shingle_size + 1, 1), 0)
        hashes = mix64(rolling_hashes[concat_ranges(padded_starts, counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets] = True
        sizes = segment_sums(is_first_occurrence[:-1], offsets)
        return ShingleSets(
            hashes[is_first_occurrence[:-1]], lengths_to_offsets(sizes), sizes
        )

    def digests(self) -> list[bytes]:
        spans = pairwise(self.offsets.tolist())
        return [
            hashlib.blake2b(self.hashes[start:stop], digest_size=16).digest()
            for start, stop in spans
        ]

    def intersections(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at `row`, which must be non-empty, with each candidate set."""
        row_hashes = self.hashes[self.offsets[row] : self.offsets[row + 1]]
        candidate_hashes = self.hashes[
            concat_ranges(self.offsets[candidates], self.sizes[candidates])
        ]
        return segment_sums(
            row_hashes.take(np.searchsorted(row_hashes, candidate_hashes), mode="clip")
            == candidate_hashes,
            lengths_to_offsets(self.sizes[candidates]),
        )


@dataclass(frozen=True)
class MinHash:
    """b-bit MinHash with LSH banding. Sets match if their Jaccard similarity is at least `min_percent` percent.

    The defaults give 38 bands, for a banding false-negative rate of 1 in 30,000 at similarity 0.75 and
    1 in 3.6 million at 0.8. `minima`, the number of permutations, must be a multiple of 64.
    """

    shingle_words: int = 5
    min_percent: int = 75
    minima: int = 192
    bits: int = 2
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self):
        if self.minima % 64 or not 0 < self.band_rows <= self.minima:
            raise ValueError(
                "minima must be a multiple of 64 that holds at least one band."
            )

    def minima_of(self, shingles: ShingleSets) -> np.ndarray:
        """Return each set's minimum hash under each permutation, remixed so that all bits are uniformly distributed."""
        keys = mix64(
            np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed)
        )
        values = (shingles.hashes >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(shingles.sizes)
        starts = shingles.offsets[non_empty]
        permuted = np.empty_like(values)
        minhashes = np.zeros((len(shingles.sizes), self.minima), np.uint64)
        for column, multiplier in enumerate(keys.astype(np.uint32) | np.uint32(1)):
            minhashes[non_empty, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(minhashes + keys)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        num_bands = self.minima // self.band_rows
        return (
            minhashes[:, : num_bands * self.band_rows]
            .reshape(-1, num_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the lowest `bits` bits of each MinHash value into one row of bytes per set, ordered by bit plane."""
        low_bytes = minhashes.astype(np.uint8)
        return np.hstack(
            [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Convert packed signatures to 64-bit words, indexed by set and bit plane."""
        return (
            to_flat_bytes(signatures)[0]
            .copy()
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the fraction of matching MinHash values, corrected for b-bit collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature, axis=1)
        ).sum(axis=1)
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair qualifies for an exact comparison."""
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - _NUM_STD_DEVS * math.sqrt(
            match_prob * (1 - match_prob) / self.minima
        ) / (1 - collision_prob)
