"""Profiling, imputation and null filtering for the movement table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.numbers import exact_mean
from rimelake.sources.schemas import ACCOUNT_KEY, MOVEMENT_MEASURES, SITE_KEY, TOTAL
from rimelake.sources.tables import Inputs


def describe_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute one row of summary statistics per measure in a single pass. Measures must share a decimal type."""
    summaries = [
        F.expr(
            f"""struct('{name}' AS measure, count({name}) AS filled, count(*) - count({name}) AS null_count,
            avg(double({name})) AS mean, stddev_samp({name}) AS stddev,
            min({name}) AS min_value, max({name}) AS max_value)"""
        )
        for name in measures
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(
        F.inline_outer("summaries")
    )


def movement_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, mean, standard deviation, min and max of each numeric column in the movement table."""
    return describe_measures(
        Inputs(spark, data_dir).table("inventory_consolidated"), MOVEMENT_MEASURES
    )


def movement_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null gross weights with the table mean, and null customers, items and units with defaults."""
    movements_df = Inputs(spark, data_dir).table("inventory_consolidated")
    mean_weight = movements_df.select(
        exact_mean("gross_weight").cast("double")
    ).scalar()
    filled_df = movements_df.fillna({"customer_id": "-", "item_id": "-", "units": 0})
    return filled_df.select(
        *ACCOUNT_KEY,
        "item_id",
        "ref_type",
        "actual_rcpt_ship_date",
        "units",
        F.coalesce(F.col("gross_weight").cast("double"), mean_weight).alias(
            "gross_weight"
        ),
        F.isnull("gross_weight").alias("was_imputed"),
    )


def movement_null_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements with non-null required columns and positive units, deriving pallets and tare weight."""
    required_columns = [
        "customer_id",
        "hdr_internal_id",
        "item_id",
        "actual_rcpt_ship_date",
    ]
    movements_df = Inputs(spark, data_dir).table("inventory_consolidated")
    pallets = F.col("receipt_pallet_count_calc") + F.col("mixed_pallet_count_calc")
    return (
        movements_df.dropna(subset=required_columns)
        .filter(F.col("units") > 0)
        .select(
            F.concat_ws("-", *SITE_KEY).alias("site"),
            F.col("customer_id").alias("account"),
            F.col("hdr_internal_id").cast("string").alias("document_no"),
            "item_id",
            F.col("actual_rcpt_ship_date")
            .cast("date")
            .cast("string")
            .alias("moved_on"),
            "units",
            pallets.cast(TOTAL).alias("pallets"),
            (F.col("gross_weight") - F.col("net_weight"))
            .cast(TOTAL)
            .alias("tare_weight"),
        )
    )
