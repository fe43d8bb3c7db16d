"""Connected components of group members under a pairwise predicate, without materializing the pairs.

A task processes a bounded-size tile (a pair of blocks), compares only pairs that are not already
known to be connected, and emits at most one edge per row.

1. Split each group into blocks; most groups fit in one. A few anchors are replicated to every block
   of their group, so a large group of near-duplicates is connected in linear time.
2. In multi-block groups, compare the members outside the largest component with all other members.
   Every pair is therefore either compared or already connected, and no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.llm.batches import (
    Batches,
    map_batches,
    column_to_numpy,
    slice_batches_by_group,
)
from rimelake.llm.components import connected_components, merge_components
from rimelake.llm.corpus import (
    checkpoint_and_clean_shuffle,
    estimate_num_partitions,
    deterministic_uniform,
)
from rimelake.operators.joins import Lookup

_NUM_ANCHORS = 16
_MEMBER_COLUMNS = ["group", "doc_id", "signature"]
_TILE_KEY = ["group", "low", "high"]

# Takes a row index and candidate row indexes within a batch, and returns the candidates that match the row.
Matcher = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PairPredicate:
    """A pairwise match condition. `payload` is the largest column it reads; `attach` adds it if members lack it."""

    payload: str
    matcher_for: Callable[[pa.RecordBatch], Matcher]
    attach: Callable[[DataFrame], DataFrame] = lambda members: members


def link_groups(
    members: DataFrame, predicate: PairPredicate, block_size: int
) -> DataFrame:
    """Return the `connected_components` of all pairs that share a group and satisfy `predicate`.

    `members` has the columns group, doc_id, weight and signature, and is scanned several times. The
    total weight of a block is approximately `block_size`.
    """
    num_partitions = estimate_num_partitions(members)
    members = members.coalesce(num_partitions)
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.sum("weight").alias("weight")
    )
    sizes = sizes.select(
        "group",
        "size",
        _num_blocks(F.col("size"), F.col("weight"), block_size).alias("blocks"),
    )
    large_groups = Lookup(
        sizes.filter(F.col("blocks") > 1).coalesce(num_partitions), ["group"]
    )
    components = connected_components(
        _link_tiles(
            _assign_diagonal_tiles(large_groups.join_onto(members, "left")), predicate
        ),
        num_partitions,
    )
    if large_groups.is_empty:
        return components
    labelled = large_groups.join_onto(members, "left_semi").join(
        components, "doc_id", "left"
    )
    labelled = checkpoint_and_clean_shuffle(
        labelled.withColumn("root", F.coalesce("root", "doc_id")).coalesce(
            num_partitions
        )
    )
    unresolved_groups = Lookup(
        _find_unresolved_groups(labelled, block_size).coalesce(num_partitions),
        ["group"],
    )
    if unresolved_groups.is_empty:
        return components
    new_edges = _link_tiles(
        _assign_remaining_tiles(unresolved_groups.join_onto(labelled)), predicate
    )
    return merge_components(components, new_edges, num_partitions)


def _num_blocks(size: Column, weight: Column, block_size: int) -> Column:
    return F.least(F.ceil(weight / block_size), size)


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_anchor = deterministic_uniform(F.col("group"), F.col("doc_id")) < F.least(
        _NUM_ANCHORS / F.col("size"), 1 / num_blocks
    )
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id"), num_blocks))
    )
    assigned = members.select(
        *_MEMBER_COLUMNS,
        F.col("doc_id").alias("root"),
        F.explode(block_ids).alias("block"),
    )
    return assigned.withColumns({"low": F.col("block"), "high": F.col("block")})


def _find_unresolved_groups(labelled: DataFrame, block_size: int) -> DataFrame:
    """Return the groups that still have members outside their largest component.

    `largest` is that component's root, `settled` its block count, and `open` the block count of the rest.
    """
    component_sizes = labelled.groupBy("group", "root").agg(
        F.count("*").alias("size"), F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("size", "weight", "root"))
    groups = component_sizes.groupBy("group").agg(
        largest["root"].alias("largest"),
        _num_blocks(largest["size"], largest["weight"], block_size).alias("settled"),
        _num_blocks(
            F.sum("size") - largest["size"],
            F.sum("weight") - largest["weight"],
            block_size,
        ).alias("open"),
    )
    return groups.filter(F.col("open") > 0)


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Hash members outside the largest component to the first blocks, and pair those with every block of the group."""
    is_unresolved = F.col("root") != F.col("largest")
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_unresolved, F.pmod(id_hash, "open")).otherwise(
        F.col("open") + F.pmod(id_hash, "settled")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.col("open") + F.when(is_unresolved, F.col("settled")).otherwise(0) - 1,
    )
    assigned = members.select(
        *_MEMBER_COLUMNS,
        "root",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return assigned.withColumns(tile_columns).drop("partner")


def _link_tiles(tiles: DataFrame, predicate: PairPredicate) -> DataFrame:
    payload = predicate.payload
    matcher_factory = predicate.matcher_for

    def link_batches(batches: Batches) -> Iterator[list]:
        for batch, offsets in slice_batches_by_group(batches, _TILE_KEY, payload):
            matcher = matcher_factory(batch)
            roots = column_to_numpy(batch, "root")
            blocks = column_to_numpy(batch, "block")
            is_low = blocks == column_to_numpy(batch, "low")
            is_high = blocks == column_to_numpy(batch, "high")
            labels = roots.copy()
            for start, stop in pairwise(offsets.tolist()):
                _merge_labels(labels, start, stop, is_low, is_high, matcher)
            yield [roots[labels != roots], labels[labels != roots]]

    partitioned = (
        predicate.attach(tiles)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "doc_id")
    )
    return map_batches(partitioned, link_batches, "doc_id long, root long")


def _merge_labels(
    labels: np.ndarray,
    start: int,
    stop: int,
    is_low: np.ndarray,
    is_high: np.ndarray,
    matcher: Matcher,
) -> None:
    """Relabel each connected component of one tile with its minimum label, in place."""
    tile_labels = labels[start:stop]
    for row in range(start, stop - 1):
        if not is_low[row]:
            break
        candidates = (
            row
            + 1
            + np.flatnonzero(
                is_high[row + 1 : stop] & (labels[row + 1 : stop] != labels[row])
            )
        )
        if len(candidates) and len(matches := matcher(row, candidates)):
            labels_to_merge = np.append(labels[matches], labels[row])
            tile_labels[np.isin(tile_labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
