"""Aggregate document lines into arrays. Output row size necessarily grows with the document's line count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.arrays import interleave, slice_from_end
from rimelake.functions.numbers import exact_mean
from rimelake.sources.schemas import SITE_KEY, TOTAL
from rimelake.sources.tables import Inputs


def transaction_key_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posted units as a sorted array, with their sum and mean.

    Duplicate values are pre-aggregated into counts before the shuffle and expanded only in the output
    row, so a skewed document sends only its distinct values to a single task.
    """
    document_key = [*SITE_KEY, "hdr_internal_id"]
    postings_df = (
        Inputs(spark, data_dir)
        .table("inventory_transaction")
        .filter(F.col("hdr_internal_id").isNotNull())
    )
    units, frequency = F.col("units"), F.col("count")
    value_counts = F.sort_array(
        F.collect_list(F.when(units.isNotNull(), F.struct(units, frequency)))
    )
    unit_list = F.flatten(
        F.transform(
            value_counts,
            lambda entry: F.array_repeat(entry["units"], entry["count"].cast("int")),
        )
    )
    return (
        postings_df.groupBy(*document_key, "units")
        .count()
        .groupBy(*document_key)
        .agg(
            F.sum(frequency).alias("postings"),
            unit_list.alias("unit_list"),
            F.count(units).alias("distinct_units"),
            F.sum(units * frequency).cast(TOTAL).alias("total_units"),
            exact_mean(units, weight=frequency).cast("double").alias("avg_units"),
        )
    )


def order_line_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrays derived from each order's line numbers, parts and suppliers, collected in line order."""
    line = F.struct(
        F.col("l_linenumber").cast("bigint").alias("number"), "l_partkey", "l_suppkey"
    )
    valid_lines_df = (
        Inputs(spark, data_dir)
        .table("lineitem")
        .dropna(subset=["l_linenumber", "l_partkey", "l_suppkey"])
    )
    orders_df = valid_lines_df.groupBy("l_orderkey").agg(
        F.sort_array(F.collect_list(line)).alias("lines")
    )

    line_numbers, parts, suppliers = map(
        F.col, ["lines.number", "lines.l_partkey", "lines.l_suppkey"]
    )
    return orders_df.select(
        "l_orderkey",
        interleave(parts, suppliers).alias("interleaved"),
        F.filter(
            F.flatten(F.array(parts, suppliers)), lambda value: value % 2 == 0
        ).alias("even_values"),
        slice_from_end(parts, -3, -1).alias("before_last"),
        F.transform(line_numbers, lambda n: n * n).alias("squares"),
        F.transform(
            F.filter(line_numbers, lambda n: n >= 0), lambda n: n * F.floor(F.sqrt(n))
        ).alias("root_products"),
        F.array_distinct(suppliers).alias("distinct_suppliers"),
        F.sort_array(parts, asc=False).alias("parts_descending"),
        F.sequence(F.lit(1), F.size(line_numbers), F.lit(2))
        .cast("array<bigint>")
        .alias("odd_positions"),
    )
