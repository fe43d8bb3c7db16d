"""Ranking and top-N operators for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rimelake.operators.joins import Lookup
from rimelake.session import materialize

_SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `output_column`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit within each
    task before the shuffle, so skewed groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(F.col(output_column) <= n)


def get_top_bottom_candidates(
    df: DataFrame, keys: Sequence[str], column: str, n: int
) -> DataFrame:
    """Return a small superset of each group's top `n` and bottom `n` rows by `column`.

    Values are hashed into buckets. At least `n` distinct values are at or above the `n`-th largest
    bucket maximum, so no row below it can be in the top `n`. The same logic applies to the bottom `n`.
    This costs one narrow scan and avoids sorting all rows in `top_n_per_group`.
    """
    keyed_df = df.filter(F.isnotnull(column)).withColumn(_GROUP_COLUMN, F.struct(*keys))
    bucket = F.pmod(F.hash(column), F.lit(16 * n))
    min_max_df = keyed_df.groupBy(_GROUP_COLUMN, bucket).agg(
        F.min(column).alias("_low"), F.max(column).alias("_high")
    )
    bounds_df = min_max_df.groupBy(_GROUP_COLUMN).agg(
        F.get(F.sort_array(F.collect_list("_low")), n - 1).alias("_low"),
        F.get(F.sort_array(F.collect_list("_high"), asc=False), n - 1).alias("_high"),
    )
    is_candidate = (
        F.isnull("_low")
        | (F.col(column) <= F.col("_low"))
        | (F.col(column) >= F.col("_high"))
    )
    return (
        Lookup(bounds_df, [_GROUP_COLUMN])
        .join_onto(keyed_df)
        .filter(is_candidate)
        .select(*df.columns)
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `order_by`.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into evenly
    sized slices, numbered within each slice, and offset by the row counts of the preceding slices.
    Without keys, rows are numbered globally, which takes a single shuffle and returns them sorted.
    """
    partitioned_df = _range_partition(df, keys, order_by)
    if keys:
        local_row_number = F.row_number().over(
            Window.partitionBy(_GROUP_COLUMN, _SLICE_COLUMN).orderBy(*order_by)
        )
    else:
        # The lower 33 bits of this ID hold the row index within the partition.
        partitioned_df = partitioned_df.sortWithinPartitions(*order_by)
        local_row_number = F.monotonically_increasing_id() % 2**33 + 1
    numbered_df = materialize(
        partitioned_df.withColumn(output_column, local_row_number)
    )
    counts_df = numbered_df.groupBy(_GROUP_COLUMN, _SLICE_COLUMN).count()
    offsets_df = counts_df.select(
        _GROUP_COLUMN,
        _SLICE_COLUMN,
        F.sum("count").over(_preceding_slices_window()).alias("_rows_before"),
    )
    row_number = F.col(output_column) + F.zeroifnull("_rows_before")
    return _join_slice_offsets(numbered_df, offsets_df).select(
        *df.columns, row_number.alias(output_column)
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], column: str, output_column: str
) -> DataFrame:
    """Add the sum of `column` over all preceding rows by `order_by`. Uses range partitioning like `add_row_numbers`."""
    preceding_rows = (
        Window.partitionBy(_SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums_df = materialize(
        _range_partition(df, [], order_by).withColumn(
            output_column, F.sum(column).over(preceding_rows)
        )
    )
    totals_df = local_sums_df.groupBy(_GROUP_COLUMN, _SLICE_COLUMN).agg(
        F.sum(column).alias(column)
    )
    offsets_df = totals_df.select(
        _GROUP_COLUMN,
        _SLICE_COLUMN,
        F.sum(column).over(_preceding_slices_window()).alias("_sum_before"),
    )
    prefix_sum = F.zeroifnull(output_column) + F.zeroifnull("_sum_before")
    return local_sums_df.join(
        F.broadcast(offsets_df), [_GROUP_COLUMN, _SLICE_COLUMN]
    ).select(*df.columns, prefix_sum.alias(output_column))


def rank_rows(
    df: DataFrame, keys: Sequence[str], column: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add `rank`, `dense_rank` and `position` within each group, ordered by `column` ascending, nulls first.

    Uses range partitioning like `add_row_numbers`. Tied values can span slices, so even a
    heavily skewed value is distributed across many tasks.
    """
    slice_window = Window.partitionBy(_GROUP_COLUMN, _SLICE_COLUMN)
    local_ranks = {
        "position": F.row_number().over(slice_window.orderBy(column, *tie_breakers)),
        "rank": F.rank().over(slice_window.orderBy(column)),
        "dense_rank": F.dense_rank().over(slice_window.orderBy(column)),
    }
    ranked_df = materialize(
        _range_partition(df, keys, [column, *tie_breakers]).withColumns(local_ranks)
    )

    slice_stats_df = ranked_df.groupBy(_GROUP_COLUMN, _SLICE_COLUMN).agg(
        F.count("*").alias("rows"),
        F.max("dense_rank").alias("values"),
        F.max("rank").alias("last_rank"),
        F.min(F.struct(column)).alias("first"),
        F.max(F.struct(column)).alias("last"),
    )
    previous_value = F.lag("last").over(
        Window.partitionBy(_GROUP_COLUMN).orderBy(_SLICE_COLUMN)
    )
    slice_stats_df = slice_stats_df.withColumns(
        {
            "continues_tie": previous_value.eqNullSafe(F.col("first")),
            "_rows_before": F.sum("rows").over(_preceding_slices_window()),
        }
    )
    continues_tie = F.col("continues_tie")
    new_value_count = F.col("values") - continues_tie.cast("int")
    rank_of_last_value = F.when(
        new_value_count > 0, F.zeroifnull("_rows_before") + F.col("last_rank")
    )
    offsets_df = slice_stats_df.select(
        _GROUP_COLUMN,
        _SLICE_COLUMN,
        "_rows_before",
        (
            F.sum(new_value_count).over(_preceding_slices_window())
            - continues_tie.cast("int")
        ).alias("_values_before"),
        F.when(
            continues_tie, F.max(rank_of_last_value).over(_preceding_slices_window())
        ).alias("_tie_rank"),
    )

    row_offset = F.zeroifnull("_rows_before")
    tie_rank = F.when(F.col("rank") == 1, F.col("_tie_rank"))
    return _join_slice_offsets(ranked_df, offsets_df).select(
        *df.columns,
        F.coalesce(tie_rank, F.col("rank") + row_offset).alias("rank"),
        (F.col("dense_rank") + F.zeroifnull("_values_before")).alias("dense_rank"),
        (F.col("position") + row_offset).alias("position"),
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows. The bounds are sampled, so the result must be computed only once."""
    id_columns = {
        _SLICE_COLUMN: F.spark_partition_id(),
        _GROUP_COLUMN: F.struct(F.lit(0), *keys),
    }
    return df.repartitionByRange(*keys, *order_by).withColumns(id_columns)


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP_COLUMN)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slice_offsets(df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Broadcast-join at most one offset row per slice, since only its first group can start in an earlier slice."""
    non_null_offsets_df = offsets_df.filter(F.col("_rows_before").isNotNull())
    return df.join(
        F.broadcast(non_null_offsets_df), [_GROUP_COLUMN, _SLICE_COLUMN], "left"
    )
