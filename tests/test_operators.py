import json
import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rimelake.operators.chunking import RecordSizeLimits, split_tree
from rimelake.operators.joins import Lookup, filter_max_per_key, salted_join
from rimelake.operators.merge import KeyedTable, upsert
from rimelake.operators.ranking import (
    get_top_bottom_candidates,
    add_row_numbers,
    rank_rows,
    top_n_per_group,
)
from rimelake.sources.store import Table
from tests.support.tables import assert_same_rows, collect_rows, collect_sorted_values


@pytest.fixture
def skewed(many_partitions):
    """Return a skewed DataFrame where half the rows share one key and most of those share one value."""
    return many_partitions.range(3000, numPartitions=12).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 101) END AS key",
        "CASE WHEN id % 10 < 6 THEN 5 WHEN id % 11 > 1 THEN id % 13 END AS value",
    )


def test_ranks_match_window_functions_when_ties_span_partitions(skewed):
    window_spec = Window.partitionBy("key").orderBy("value")
    expected_df = skewed.withColumns(
        {
            "rank": F.rank().over(window_spec),
            "dense_rank": F.dense_rank().over(window_spec),
            "position": F.row_number().over(window_spec.orderBy("value", "id")),
        }
    )
    assert_same_rows(
        rank_rows(skewed, ["key"], "value", ["id"]), collect_rows(expected_df)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_match_window_function_without_partition_skew(skewed, keys):
    order_by = [F.desc_nulls_last("value"), "id"]
    numbered_df = add_row_numbers(skewed, keys, order_by, "n")
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_same_rows(numbered_df, collect_rows(expected_df))
    assert max_partition_size(numbered_df) < 750


def max_partition_size(df):
    return max(
        collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    top_n_per_group(skewed, ["key"], ["id"], 2, "place").explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


@pytest.mark.parametrize("value", ["id", "value"])
def test_candidates_include_top_and_bottom_n_rows(skewed, value):
    candidates_df = get_top_bottom_candidates(skewed, ["key"], value, 3)
    assert candidates_df.filter("key = 'hot'").count() < 300
    for order_by in ([F.asc(value), "id"], [F.desc(value), "id"]):
        expected_df = top_n_per_group(
            skewed.dropna(subset=value), ["key"], order_by, 3, "place"
        )
        assert_same_rows(
            top_n_per_group(candidates_df, ["key"], order_by, 3, "place"),
            collect_rows(expected_df),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_broadcast_and_salted_lookups_match_regular_join(
    skewed, how, max_broadcast_bytes
):
    counts_df = skewed.filter("key IS NULL OR key > '5'").groupBy("key").count()
    lookup = Lookup(counts_df, ["key"], max_broadcast_bytes)
    assert lookup.is_small == bool(max_broadcast_bytes)
    assert_same_rows(
        lookup.join_onto(skewed, how), collect_rows(skewed.join(counts_df, "key", how))
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(skewed):
    duplicates_df = skewed.select("key")
    assert (
        max_partition_size(
            salted_join(duplicates_df, duplicates_df.distinct(), ["key"])
        )
        < 750
    )


def test_filter_max_per_key_keeps_all_ties(skewed):
    expected_df = skewed.withColumn(
        "top", F.max("value").over(Window.partitionBy("key"))
    )
    expected_df = expected_df.filter("value = top AND key IS NOT NULL").drop("top")
    assert_same_rows(
        filter_max_per_key(skewed, ["key"], "value"), collect_rows(expected_df)
    )


def test_upsert_updates_only_provided_and_eligible_columns(spark):
    target_df = spark.createDataFrame(
        [
            (1, "a", "b", "c", "old"),
            (2, "a", "b", "c", "old"),
            (4, "a", "b", "c", "old"),
        ],
        "k int, always string, flagged string, other string, created string",
    )
    changes_df = spark.createDataFrame(
        [
            (2, None, "B", False, "new"),
            (3, "A", "B", True, "new"),
            (4, "A", None, True, "new"),
        ],
        "k int, always string, flagged string, sets_it boolean, created string",
    )
    merged_df = upsert(
        target_df,
        changes_df,
        ["k"],
        insert_only=["created"],
        only_if={"flagged": "sets_it"},
    )
    assert collect_sorted_values(merged_df, *target_df.columns) == [
        (1, "a", "b", "c", "old"),
        (2, None, "b", "c", "old"),
        (3, "A", "B", None, "new"),
        (4, "A", None, "c", "old"),
    ]


def test_keyed_table_compacts_automatically(spark, store):
    table = Table("totals", "id bigint, n bigint")
    totals = KeyedTable(table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n")))
    for _ in range(9):
        with store.transaction() as transaction:
            assert (
                totals.upsert(
                    transaction,
                    spark.range(2, numPartitions=1).withColumn("n", F.lit(1)),
                )
                == 2
            )
    assert collect_sorted_values(totals.read(store.snapshot()), "id", "n") == [
        (0, 9),
        (1, 9),
    ]
    assert len(store.snapshot().folders(totals.table)) == 2


@pytest.mark.parametrize("mix", [[5], [1, 40, 300], [3, 520, 700], [2, 990, 3000]])
@pytest.mark.parametrize("note", ["", "n" * 700, "n" * 2000], ids=len)
def test_chunks_preserve_order_and_respect_size_limits(mix, note):
    rng = random.Random(3)
    limits = RecordSizeLimits(limit=1024, target=500)
    elements = ["é" * (rng.choice(mix) // 2) for _ in range(300)]
    chunks, positions = zip(
        *split_tree({"note": note, "list": elements}, [["list"]], limits)
    )
    parts = [chunk["list"] for chunk in chunks]
    sizes = [
        len(json.dumps(chunk, ensure_ascii=False, separators=(",", ":")).encode())
        for chunk in chunks
    ]
    assert sum(parts, []) == elements and {chunk["note"] for chunk in chunks} == {note}
    assert [start for (start,) in positions] == list(
        accumulate(map(len, parts[:-1]), initial=1)
    )
    assert all(
        size < limits.limit or len(part) == 1 for size, part in zip(sizes, parts)
    )
    assert sum(sizes) / len(sizes) >= limits.target / 2
