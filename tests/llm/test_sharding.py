import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rimelake.llm.sharding import (
    assign_shards,
    build_regular_tree,
    shard_assignment,
    select_shard,
    write_shards,
)
from tests.llm.plain import EDGE_CASE_TEXTS, create_docs_df, make_doc_rows
from tests.support.tables import collect_rows, collect_sorted_values


def count_shard_moves(spark, old_weights, new_weights) -> Counter:
    shard_columns = [
        select_shard(F.col("id"), build_regular_tree(weights))
        for weights in (old_weights, new_weights)
    ]
    return Counter(
        collect_sorted_values(
            spark.range(40_000).select(*shard_columns).toDF("before", "after"),
            "before",
            "after",
        )
    )


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_assigns_shards_to_sample_documents(spark, sample_dir, sample_documents):
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(shard_assignment(spark, sample_dir))
    }
    for document in sample_documents:
        row, content = rows_by_id[document["doc_id"]], document["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(content) + 1,
            zlib.crc32(content),
            "key",
        )
        assert row["grown_shard"] in (row["shard"], 8)
    assert {row["grown_shard"] for row in rows_by_id.values()} == set(range(9))
    assert_contiguous_slots(
        [(row["shard"], row["slot"]) for row in rows_by_id.values()]
    )


def test_shard_sizes_match_weights_and_rows_move_only_to_upweighted_subtrees(spark):
    weights = [1, 2, 0, 1, 3, 1, 1, 1, 2]
    move_counts = count_shard_moves(spark, weights, [4, *weights[1:]])
    for shard, weight in enumerate(weights):
        assert sum(
            n for (old_shard, _), n in move_counts.items() if old_shard == shard
        ) == pytest.approx(40_000 * weight / 12, rel=0.06)
    for old_shard, new_shard in move_counts:
        moved_into_region = old_shard // 4 != 0 and new_shard // 4 == 0
        moved_into_rack = old_shard // 2 == 1 and new_shard // 2 == 0
        assert (
            old_shard == new_shard
            or moved_into_region
            or moved_into_rack
            or (old_shard, new_shard) == (1, 0)
        )


def test_slots_do_not_depend_on_partitioning(spark, many_partitions):
    rows = make_doc_rows(["x"] * 3000)
    tree = build_regular_tree([1] * 5)
    few_partitions_df, many_partitions_df = (
        assign_shards(create_docs_df(session, rows), tree)
        for session in (spark, many_partitions)
    )
    assert collect_sorted_values(
        few_partitions_df, "doc_id", "shard", "slot"
    ) == collect_sorted_values(many_partitions_df, "doc_id", "shard", "slot")


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = create_docs_df(
        spark,
        make_doc_rows(EDGE_CASE_TEXTS) * 2 + [{"doc_id": None, "text": "no id"}] * 2,
    )
    write_shards(docs_df, build_regular_tree([1] * 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_values(written_df, "doc_id", "text") == collect_sorted_values(
        docs_df, "doc_id", "text"
    )
    assert_contiguous_slots(collect_sorted_values(written_df, "shard", "slot"))


def test_rejects_tree_with_zero_total_weight(spark):
    with pytest.raises(ValueError):
        select_shard(F.lit(1), build_regular_tree([0, 0]))
