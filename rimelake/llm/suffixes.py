"""Array routines for passage deduplication: bucketing suffixes by q-gram minimizer, and bucket refinement.

A *window* is a fixed-length prefix of a suffix, identified by its start position.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rimelake.llm.ragged import (
    hash_ngrams,
    find_sequence_indexes,
    pack_bytes,
    run_offsets,
)

_BLOCK_SIZE = 32 * 1024
_MAX_RUN_LENGTH = 1024
_INITIAL_DEPTH = 8


class BucketRuns(NamedTuple):
    """Runs of consecutive windows in a text that share a bucket, with the occurrence count of its q-gram."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    buckets: np.ndarray
    occurrences: np.ndarray


def compute_bucket_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, gram_size: int
) -> BucketRuns:
    """Bucket each window by its minimizer: the q-gram with the smallest hash, taking the leftmost on ties.

    Identical windows have the same minimizer. Adjacent windows usually do too, so a run covers about
    half of `window_size - gram_size` windows.
    """
    limits = offsets[1:] - window_size + 1
    has_window = limits > offsets[:-1]
    if not has_window.any():
        return BucketRuns(*[np.empty(0, np.int64)] * 5)
    blocks = [
        _select_minimizers(data, block_start, window_size, gram_size)
        for block_start in range(0, len(data) - window_size + 1, _BLOCK_SIZE)
    ]
    change_points, gram_starts, buckets = map(np.concatenate, zip(*blocks))
    distinct_indexes = run_offsets(gram_starts)[:-1]
    change_points = change_points[distinct_indexes]
    buckets = buckets[distinct_indexes]

    bounds = np.sort(
        np.concatenate((change_points, offsets[:-1][has_window], limits[has_window]))
    )
    starts, lengths = bounds[:-1], np.diff(bounds)
    text_ids = find_sequence_indexes(offsets[:-1], starts)
    is_valid = (starts < limits[text_ids]) & (lengths > 0)
    starts = starts[is_valid]
    lengths = lengths[is_valid]
    text_ids = text_ids[is_valid]
    buckets = buckets[find_sequence_indexes(change_points, starts)]
    starts = starts - offsets[text_ids]

    # Periodic text repeats the same minimizer. Merge those runs, up to a bounded length.
    merged_offsets = run_offsets(text_ids, buckets, starts // _MAX_RUN_LENGTH)
    first_runs = merged_offsets[:-1]
    return BucketRuns(
        text_ids[first_runs],
        starts[first_runs],
        np.add.reduceat(lengths, first_runs),
        buckets[first_runs],
        np.diff(merged_offsets),
    )


def _select_minimizers(
    data: np.ndarray, block_start: int, window_size: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows in a block at which the minimizer changes, with each minimizer's start and hash."""
    hashes = hash_ngrams(
        data[block_start : block_start + _BLOCK_SIZE + window_size - 1], gram_size
    )
    position_mask = np.uint64(2 ** (_BLOCK_SIZE + window_size).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    grams_per_window = window_size - gram_size + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    change_points = run_offsets(minima)[:-1]
    gram_starts = (minima[change_points] & position_mask).view(np.int64)
    return (
        block_start + change_points,
        block_start + gram_starts,
        hashes[gram_starts].view(np.int64),
    )


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the sorted start positions of windows that occur more than once, using bucket-pointer refinement.

    Suffixes are first sorted into buckets by their leading bytes, and each points to its bucket.
    Each bucket is then sorted by its members' pointers at a later offset, and split where those
    differ. The next round reads the updated pointers, so the sorted depth doubles. A suffix is
    dropped once its bucket is a singleton or its text ends (Schürmann and Stoye, 2007).
    """
    bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    depth = min(_INITIAL_DEPTH, window_size)
    suffixes = np.flatnonzero(bytes_left >= depth)
    keys = pack_bytes(data, suffixes, depth)
    while True:
        order = np.argsort(keys)
        bounds = run_offsets(keys[order])
        sizes = np.diff(bounds)
        suffixes = suffixes[order[np.repeat(sizes > 1, sizes)]]
        pointers = np.full(len(data), -1)
        pointers[suffixes] = np.repeat(bounds[:-1][sizes > 1], sizes[sizes > 1])
        if depth == window_size:
            return np.flatnonzero(pointers >= 0)
        offset = min(depth, window_size - depth)
        depth += offset
        current = pointers[:-offset]
        shifted = pointers[offset:]
        suffixes = np.flatnonzero(
            (current >= 0) & (shifted >= 0) & (bytes_left[:-offset] >= depth)
        )
        keys = current[suffixes] * len(data) + shifted[suffixes]
