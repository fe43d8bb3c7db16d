"""Exact substring deduplication: remove repeated passages using bucketed suffix sorting.

A suffix array of the whole corpus would be several times its size. To find duplicates, suffixes only
need to be sorted up to the passage length, and only within buckets that can contain a duplicate:

1. Bucket suffixes by a q-gram, represented as runs of positions without any text.
2. Skip buckets with a single occurrence. For the others, fetch each run's bytes as a *segment*.
3. Repartition by bucket and sort within each task using bucket-pointer refinement.
4. Reduce oversized (`crowded`) buckets to their distinct segments first. Repeat the steps on these
   with a longer q-gram, which splits the bucket, until the q-gram reaches the passage length.

Hashes only assign suffixes to buckets. Equality is always checked by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.batches import (
    Batches,
    map_batches,
    column_to_numpy,
    slice_batches,
    slice_batches_by_group,
)
from rimelake.llm.corpus import (
    checkpoint_and_clean_shuffle,
    deduplicate_by_id,
    read_documents,
    text_or_empty,
)
from rimelake.llm.ragged import (
    binary_array,
    distinct,
    to_flat_bytes,
    list_array,
    lengths_to_offsets,
    find_sequence_indexes,
    run_offsets,
    segment_sums,
)
from rimelake.llm.suffixes import compute_bucket_runs, find_repeated_windows

# The q-gram length at each level, as a fraction of the passage length.
_GRAM_LENGTH_RATIOS = (0.32, 0.84, 1.0)

_REFINE_BATCH_SIZE = 128 * 1024
_SEGMENTS_PER_BATCH = 10_000


def remove_repeated_passages(
    docs: DataFrame, passage_length: int = 200, max_bucket: int = 1024
) -> DataFrame:
    """Return one row per document: doc_id, n_bytes, the removed `spans` (start, stop) and the `remaining` bytes.

    A byte is removed if it is part of a substring of `passage_length` bytes that also occurs elsewhere,
    in the same or another document, overlapping or not. All occurrences are removed, including the
    first. Substrings never cross document boundaries. Spans are maximal and measured in UTF-8 bytes,
    so a span may end inside a character.

    Nothing is removed from null, empty or shorter texts. Null and duplicate ids are handled by
    `deduplicate_by_id`. `max_bucket` limits how many segments are sorted together and does not affect
    the result.
    """
    texts = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("data")
    )
    covered_ranges = _find_covered_ranges(texts, passage_length, max_bucket)
    ranges_by_doc = covered_ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges")
    )
    texts_with_ranges = texts.join(ranges_by_doc.hint("shuffle_hash"), "doc_id", "left")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, remaining binary"
    return map_batches(texts_with_ranges, _cut_out_spans, schema)


def _find_covered_ranges(
    texts: DataFrame, passage_length: int, max_bucket: int
) -> DataFrame:
    """Return possibly overlapping byte ranges (doc_id, start, stop) that cover all repeated passages.

    A *piece* is the input unit of a level: a document at first, then a distinct segment of an oversized
    bucket. `origin` is its byte offset in its document. A piece with multiple `copies` has already been
    reported as a duplicate and is carried forward only so that other pieces can match it.
    """
    pieces = texts.withColumns(
        {"piece": F.col("doc_id"), "origin": F.lit(0), "copies": F.lit(1)}
    )
    range_dfs = []
    for gram_length in sorted(
        {max(round(ratio * passage_length), 1) for ratio in _GRAM_LENGTH_RATIOS}
    ):
        segments = checkpoint_and_clean_shuffle(
            _extract_segments(
                pieces,
                _find_shared_runs(pieces, passage_length, gram_length, max_bucket),
                passage_length,
            )
        )
        range_dfs.append(
            _refine_segments(segments.filter(~F.col("crowded")), passage_length)
        )
        oversized_buckets = segments.filter("crowded")
        # The minimum doc_id and origin are a valid location only for a single copy, and are used only in that case.
        aggregations = [
            F.sum("copies").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.min("origin").alias("origin"),
        ]
        pieces = oversized_buckets.groupBy("bucket", "data").agg(*aggregations)
        pieces = checkpoint_and_clean_shuffle(
            pieces.withColumn("piece", F.monotonically_increasing_id())
        )
        if pieces.isEmpty():
            break
        is_single_copy = F.col("copies") == 1
        join_keys = ["doc_id", "origin"]
        candidate_ranges = oversized_buckets.filter(is_single_copy).select(
            *join_keys, F.col("origin") + F.length("data")
        )
        range_dfs.append(
            candidate_ranges.join(
                pieces.filter(is_single_copy).select(*join_keys), join_keys, "left_anti"
            )
        )
    else:
        range_dfs.append(_refine_segments(pieces, passage_length))
    return reduce(lambda left, right: left.union(right), range_dfs)


def _find_shared_runs(
    pieces: DataFrame, passage_length: int, gram_length: int, max_bucket: int
) -> DataFrame:
    """Return each piece's `runs` that fall in buckets with multiple occurrences."""

    def compute_runs(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "data"):
            runs = compute_bucket_runs(
                *to_flat_bytes(batch["data"]), passage_length, gram_length
            )
            weights = np.minimum(
                runs.occurrences * column_to_numpy(batch, "copies")[runs.texts], 2
            )
            yield [
                runs.buckets,
                column_to_numpy(batch, "piece")[runs.texts],
                runs.starts,
                runs.windows,
                weights,
            ]

    schema = "bucket long, piece long, start int, windows int, weight int"
    runs = map_batches(pieces.select("piece", "copies", "data"), compute_runs, schema)
    bucket_sizes = (
        runs.groupBy("bucket")
        .agg(F.sum("weight").alias("size"))
        .filter(F.col("size") > 1)
    )
    # Checkpoint the sizes so that both sides of the join are plain shuffles, which lets Spark split skewed keys.
    shared_buckets = checkpoint_and_clean_shuffle(
        bucket_sizes.select("bucket", (F.col("size") > max_bucket).alias("crowded"))
    )
    run = F.struct("start", "windows", "bucket", "crowded")
    joined = runs.join(shared_buckets.hint("shuffle_hash"), "bucket")
    return joined.groupBy("piece").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def _extract_segments(
    pieces: DataFrame, runs: DataFrame, passage_length: int
) -> DataFrame:
    def slice_segments(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "data"):
            data, offsets = to_flat_bytes(batch["data"])
            content = data.tobytes()
            all_runs, parent_rows = _flatten_struct_lists(batch["runs"])
            for batch_start in range(0, len(parent_rows), _SEGMENTS_PER_BATCH):
                run_batch, rows = (
                    all_runs.slice(batch_start, _SEGMENTS_PER_BATCH),
                    parent_rows[batch_start : batch_start + _SEGMENTS_PER_BATCH],
                )
                starts = offsets[rows] + column_to_numpy(run_batch, "start")
                stops = (
                    starts + column_to_numpy(run_batch, "windows") + passage_length - 1
                )
                segments = [
                    content[start:stop]
                    for start, stop in zip(starts.tolist(), stops.tolist())
                ]
                doc_ids, origins, copies = (
                    column_to_numpy(batch, name)[rows]
                    for name in ("doc_id", "origin", "copies")
                )
                yield [
                    run_batch["bucket"],
                    run_batch["crowded"],
                    doc_ids,
                    origins + column_to_numpy(run_batch, "start"),
                    copies,
                    segments,
                ]

    joined = pieces.join(runs.hint("shuffle_hash"), "piece").select(
        "doc_id", "origin", "copies", "data", "runs"
    )
    schema = "bucket long, crowded boolean, doc_id long, origin int, copies long, data binary"
    return map_batches(joined, slice_segments, schema)


def _refine_segments(segments: DataFrame, passage_length: int) -> DataFrame:
    """Find repeated byte ranges within complete buckets. Identical segments match in full and are sorted only once."""

    def refine_buckets(batches: Batches) -> Iterator[list]:
        for batch, bucket_offsets in slice_batches_by_group(
            batches, ["bucket"], "data", _REFINE_BATCH_SIZE
        ):
            doc_ids, origins, copies = (
                column_to_numpy(batch, name) for name in ("doc_id", "origin", "copies")
            )
            _, content_ids = distinct(batch["data"])
            is_unique = np.bincount(content_ids, copies)[content_ids] == 1
            is_new_duplicate = (copies == 1) & ~is_unique
            yield [
                doc_ids[is_new_duplicate],
                origins[is_new_duplicate],
                (origins + np.diff(to_flat_bytes(batch["data"])[1]))[is_new_duplicate],
            ]

            needs_refinement = np.repeat(
                segment_sums(is_unique, bucket_offsets) > 0, np.diff(bucket_offsets)
            )
            rows = np.unique(content_ids, return_index=True)[1]
            rows = rows[needs_refinement[rows]]
            data, offsets = to_flat_bytes(batch["data"].take(rows))
            repeat_starts = find_repeated_windows(data, offsets, passage_length)
            segment_indexes = find_sequence_indexes(offsets, repeat_starts)
            run_bounds = run_offsets(
                repeat_starts - np.arange(len(repeat_starts)), segment_indexes
            )
            segment_indexes = segment_indexes[run_bounds[:-1]]
            starts = (
                origins[rows[segment_indexes]]
                + repeat_starts[run_bounds[:-1]]
                - offsets[segment_indexes]
            )
            is_unreported = is_unique[rows[segment_indexes]]
            yield [
                doc_ids[rows[segment_indexes]][is_unreported],
                starts[is_unreported],
                (starts + np.diff(run_bounds) + passage_length - 1)[is_unreported],
            ]

    partitioned = segments.select(
        "bucket", "doc_id", "origin", "copies", "data"
    ).repartition("bucket")
    return map_batches(
        partitioned.sortWithinPartitions("bucket"),
        refine_buckets,
        "doc_id long, start int, stop int",
    )


def _cut_out_spans(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches, "data"):
        data, offsets = to_flat_bytes(batch["data"])
        ranges, rows = _flatten_struct_lists(batch["ranges"])
        starts = offsets[rows] + column_to_numpy(ranges, "start")
        stops = offsets[rows] + column_to_numpy(ranges, "stop")
        order = np.argsort(starts)
        rows = rows[order]
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        merge_bounds = run_offsets(rows, np.cumsum(starts > np.roll(max_stops, 1)))
        rows = rows[merge_bounds[:-1]]
        starts = starts[merge_bounds[:-1]]
        stops = max_stops[merge_bounds[1:] - 1]

        interval_lengths = np.diff(
            np.column_stack((starts, stops)).ravel(), prepend=0, append=len(data)
        )
        remaining_bytes = data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        span_offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        remaining_texts = binary_array(
            remaining_bytes, offsets - lengths_to_offsets(stops - starts)[span_offsets]
        )
        yield [
            batch["doc_id"],
            np.diff(offsets),
            list_array(spans, span_offsets),
            remaining_texts,
        ]


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the flattened structs and the parent row index of each."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return pa.RecordBatch.from_struct_array(lists.flatten()), np.repeat(
        np.arange(len(lists)), counts
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )
