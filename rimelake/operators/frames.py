"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that references it. It never
    does so with the output of a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def create_values_df(
    spark: SparkSession, name: str, values: Iterable[object], data_type: str = "string"
) -> DataFrame:
    """Create a single-column DataFrame from a short list of expected values, such as dates or interfaces."""
    values_array = F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{data_type}>"
    )
    return spark.range(1, numPartitions=1).select(F.explode(values_array).alias(name))


def build_date_spine(df: DataFrame, date_col: Column | str, name: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum `date_col` in `df`, inclusive."""
    return df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias(name)).select(
        F.explode(name).alias(name)
    )
