"""Adjustment metrics: units posted into and out of stock outside of orders and receipts.

A posting counts once per matching movement and, for AMC reasons, once per matching setting.
To avoid join fan-out, both sides are pre-aggregated by lot and the sums are multiplied by the match counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.plans.kpi.amc import ADJUSTMENT_CODES, with_weights
from rimelake.plans.kpi.movements import (
    ADJUSTMENT_IN,
    ADJUSTMENT_OUT,
    select_dated_movements,
)
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import ACCOUNT_KEY, ACCOUNT_DAY_KEY, TOTAL
from rimelake.sources.tables import Inputs

ADJUSTED_LOT_KEY = [*ACCOUNT_KEY, "hdr_internal_id", "ref_type", "whse_lot_number"]

# The two overall metrics, and the column used to weight postings in each.
ALL_ADJUSTED = "total_adjusted_units"
AMC_ADJUSTED = "total_amc_adjusted_units"
_WEIGHT_COLUMNS = {ALL_ADJUSTED: "weight", AMC_ADJUSTED: "settings"}

# The signed inbound and outbound columns whose absolute values add up to each overall metric.
OVERALL_UNITS_COLUMNS = {
    ALL_ADJUSTED: ("total_adjusted_units_plus", "total_adjusted_units_minus"),
    AMC_ADJUSTED: ("amc_adjusted_units_plus", "amc_adjusted_units_minus"),
}


def overall_units(metric: str) -> Column:
    """Add inbound and outbound units as absolute values, since source systems sign outbound units differently."""
    inbound_column, outbound_column = OVERALL_UNITS_COLUMNS[metric]
    return (F.abs(inbound_column) + F.abs(outbound_column)).cast(TOTAL)


def get_adjustment_postings(inputs: Inputs, scope: Scope = Scope()) -> DataFrame:
    """Return adjustment postings, with the posting date as `report_date`."""
    postings_df = inputs.table("inventory_transaction").filter(
        F.col("ref_type").isin(ADJUSTMENT_IN, ADJUSTMENT_OUT)
        & F.col("transaction_date").isNotNull()
    )
    return scope.restrict(
        postings_df.withColumn("report_date", F.col("transaction_date").cast("date"))
    )


def compute_adjustment_metrics(
    inputs: Inputs, metrics: Sequence[str], scope: Scope = Scope()
) -> DataFrame:
    """Compute the given `metrics` (keys of `OVERALL_UNITS_COLUMNS`) per day and account.

    A metric and its inbound and outbound sums are null if none of its postings matches a movement.
    """
    settings_df = (
        inputs.table("cfg_customer_settings") if AMC_ADJUSTED in metrics else None
    )
    postings_df = with_weights(
        get_adjustment_postings(inputs, scope), settings_df, ADJUSTMENT_CODES
    )
    postings_df = postings_df.dropna(
        how="all", subset=[_WEIGHT_COLUMNS[metric] for metric in metrics]
    )
    weighted_sums = [
        F.sum(F.zeroifnull("units") * F.col(_WEIGHT_COLUMNS[metric]))
        .cast(TOTAL)
        .alias(metric)
        for metric in metrics
    ]
    posting_totals_df = postings_df.groupBy(*ADJUSTED_LOT_KEY, "report_date").agg(
        *weighted_sums
    )

    # A posting can lag its movement by days, so include movements from all dates.
    movements_df = select_dated_movements(
        inputs.table("inventory_consolidated"), ADJUSTMENT_IN, ADJUSTMENT_OUT
    )
    filter_by_postings = scope.partner_filter(
        get_adjustment_postings(inputs, scope), "hdr_internal_id"
    )
    movement_counts_df = (
        filter_by_postings(movements_df).groupBy(*ADJUSTED_LOT_KEY).count()
    )

    sum_exprs = [
        F.sum(
            F.col(metric)
            * F.when(F.col("ref_type") == ref_type, F.col("count")).otherwise(0)
        )
        .cast(TOTAL)
        .alias(column)
        for metric in metrics
        for ref_type, column in zip(
            (ADJUSTMENT_IN, ADJUSTMENT_OUT), OVERALL_UNITS_COLUMNS[metric]
        )
    ]
    daily_totals_df = (
        posting_totals_df.join(movement_counts_df, ADJUSTED_LOT_KEY)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*sum_exprs)
    )
    return daily_totals_df.withColumns(
        {metric: overall_units(metric) for metric in metrics}
    )


def kpi_total_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units adjusted into and out of stock, per day, site and customer."""
    return compute_adjustment_metrics(Inputs(spark, data_dir), [ALL_ADJUSTED])


def kpi_amc_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units adjusted for reasons attributed to the warehouse, per day, site and customer."""
    return compute_adjustment_metrics(Inputs(spark, data_dir), [AMC_ADJUSTED])
