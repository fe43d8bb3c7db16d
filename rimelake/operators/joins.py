"""Broadcast and salted joins of per-key aggregates back onto a large, skewed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rimelake.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_SALT_COLUMN = "_salt"
_SALT_COUNT_COLUMN = "_spread"


class Lookup:
    """A lookup table that is materialised and measured once, then joined onto large tables.

    A lookup within `max_broadcast_bytes` is broadcast to avoid shuffling the large side.
    A larger one is joined with its hot keys salted.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        observation = Observation()
        self.rows = materialize(
            rows.observe(
                observation,
                F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes"),
            )
        )
        self.keys = list(keys)
        size_bytes = observation.get["bytes"]
        self.is_empty = size_bytes is None
        self.is_small = self.is_empty or size_bytes <= max_broadcast_bytes

    def join_onto(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join with `fact_df` on the left. Supports inner, left, left_semi and left_anti joins."""
        if self.is_small:
            return fact_df.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(fact_df, self.rows, self.keys, how)


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys salted, so a key with n partitions' worth of fact rows is spread over n tasks.

    Only the lookup rows of hot keys are replicated. A hot key exceeds the average partition size, so
    there are fewer hot keys than shuffle partitions, which bounds their broadcast. A fact row's salt
    is derived from its input partition ID, so it is stable across task retries and also separates
    exact duplicate rows.
    """
    keys = list(keys)
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = fact_df.groupBy(*keys).agg(F.count("*").alias(_SALT_COUNT_COLUMN))
    rows_per_partition = key_counts_df.select(
        F.ceil(F.sum(_SALT_COUNT_COLUMN) / num_partitions)
    ).scalar()
    salt_counts_df = key_counts_df.withColumn(
        _SALT_COUNT_COLUMN,
        F.ceil(F.col(_SALT_COUNT_COLUMN) / rows_per_partition).cast("int"),
    )
    hot_keys_df = F.broadcast(
        materialize(salt_counts_df.filter(F.col(_SALT_COUNT_COLUMN) > 1))
    )
    salt_count = F.coalesce(F.col(_SALT_COUNT_COLUMN), F.lit(1))

    salted_df = fact_df.join(hot_keys_df, keys, "left").withColumn(
        _SALT_COLUMN, F.spark_partition_id() % salt_count
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_df.drop(_SALT_COUNT_COLUMN)
        .join(
            replicated_df.drop(_SALT_COUNT_COLUMN).hint("merge"),
            [*keys, _SALT_COLUMN],
            how,
        )
        .drop(_SALT_COLUMN)
    )


def filter_max_per_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows with the maximum `column` for their key, without shuffling a whole key to one task.

    Only keys with multiple distinct values are looked up, and these are often few enough to broadcast.
    Rows with a null key or value are dropped.
    """
    non_null_df = rows.dropna(subset=[*keys, column])
    ranges_df = non_null_df.groupBy(*keys).agg(
        F.min(column).alias("_least"), F.max(column).alias("_greatest")
    )
    max_lookup = Lookup(
        ranges_df.filter(F.col("_least") != F.col("_greatest")).drop("_least"), keys
    )
    is_max = F.isnull("_greatest") | (F.col(column) == F.col("_greatest"))
    return (
        max_lookup.join_onto(non_null_df, "left").filter(is_max).select(*rows.columns)
    )
