"""Order metrics: units cut from shipped orders, and lead time from creation to dispatch.

Before the join, headers and lines are aggregated to one row per order, and movements are deduplicated
per order, day and customer. This prevents join fan-out from duplicates and very large orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import whole_hours_between
from rimelake.functions.numbers import exact_mean
from rimelake.operators.frames import union_all
from rimelake.plans.kpi.amc import CUT_CODES, with_weights
from rimelake.plans.kpi.movements import (
    ORDER,
    customer_id_or_default,
    select_dated_movements,
)
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import ACCOUNT_DAY_KEY, SITE_KEY
from rimelake.sources.tables import Inputs

ORDER_KEY = [*SITE_KEY, "hdr_internal_id"]
LINE_KEY = [*ORDER_KEY, "internal_id"]
DISPATCHED = "DISPATCHED"

# The two cut measures, and the column each uses to weight the versions of an order line.
ALL_CUTS = "out_cut_units"
AMC_CUTS = "total_amc_out_cut_units"
_CUT_WEIGHT_COLUMNS = {ALL_CUTS: "weight", AMC_CUTS: "settings"}


def get_order_days(inputs: Inputs, scope: Scope) -> DataFrame:
    """Return the distinct combinations of order, day and customer in the order movements."""
    order_movements = select_dated_movements(
        inputs.table("inventory_consolidated"), ORDER, scope=scope
    )
    return order_movements.select(
        *ORDER_KEY, "report_date", customer_id_or_default()
    ).distinct()


def lead_time_hours() -> Column:
    """Return the whole hours between creation and dispatch for an order header."""
    return whole_hours_between(F.col("create_date"), F.col("actual_rcpt_ship_date"))


def hours_to_days(hours: Column) -> Column:
    return hours.cast("double") / 24


def get_cut_details(inputs: Inputs, cuts: Sequence[str]) -> DataFrame:
    """Return the order line versions that have cut units, with the weights required by `cuts`."""
    details = inputs.table("document_dtl").withColumnRenamed(
        "cut_reason_code", "reason_code"
    )
    settings = inputs.table("cfg_customer_settings") if AMC_CUTS in cuts else None
    is_cut = (F.col("document_type") == ORDER) & (F.col("cut_units") > 0)
    weighted_details = with_weights(details.filter(is_cut), settings, CUT_CODES)
    return weighted_details.dropna(
        how="all", subset=[_CUT_WEIGHT_COLUMNS[name] for name in cuts]
    )


def get_shipped_orders(
    inputs: Inputs, scope: Scope = Scope(), cuts: Sequence[str] = ()
) -> DataFrame:
    """Join `get_order_days` to header and line aggregates, keeping orders that have a shipped header.

    Adds `is_dispatched`, `hours` (the mean lead time of the order's dispatched headers), and a column
    of cut units for each measure in `cuts` (null if the order has no matching lines). A line with
    multiple versions contributes their weighted mean.
    """
    order_days = get_order_days(inputs, scope)
    filter_to_orders = scope.partner_filter(order_days, "hdr_internal_id")

    headers = inputs.table("document_hdr").withColumnRenamed(
        "internal_id", "hdr_internal_id"
    )
    shipped_headers = headers.filter(
        (F.col("document_type") == ORDER) & F.col("day_of_ship_rcv").isNotNull()
    )
    is_dispatched = F.col("status").eqNullSafe(DISPATCHED)
    header_facts = filter_to_orders(shipped_headers).select(
        *ORDER_KEY,
        is_dispatched.alias("is_dispatched"),
        F.when(is_dispatched, lead_time_hours()).alias("hours"),
    )
    cut_means = [
        exact_mean("cut_units", F.col(_CUT_WEIGHT_COLUMNS[name])).alias(name)
        for name in cuts
    ]
    line_facts = (
        [
            filter_to_orders(get_cut_details(inputs, cuts))
            .groupBy(*LINE_KEY)
            .agg(*cut_means)
        ]
        if cuts
        else []
    )
    facts_by_order = union_all([header_facts, *line_facts]).groupBy(*ORDER_KEY)
    orders = facts_by_order.agg(
        F.bool_or("is_dispatched").alias("is_dispatched"),
        exact_mean("hours").alias("hours"),
        *(F.sum(name).alias(name) for name in cuts),
    )
    return order_days.join(orders.filter(F.col("is_dispatched").isNotNull()), ORDER_KEY)


def compute_order_metrics(
    inputs: Inputs, scope: Scope = Scope(), cuts: Sequence[str] = ()
) -> DataFrame:
    """Compute the dispatched order count, mean lead time in days and `cuts` totals per day and account."""
    grouped_orders = get_shipped_orders(inputs, scope, cuts).groupBy(*ACCOUNT_DAY_KEY)
    return grouped_orders.agg(
        F.count_if("is_dispatched").alias("order_count"),
        F.try_divide(hours_to_days(F.sum("hours")), F.count("hours")).alias(
            "avg_lead_time"
        ),
        *(F.sum(name).cast("double").alias(name) for name in cuts),
    )


def kpi_out_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units cut from shipped orders, per day, site and customer."""
    return (
        compute_order_metrics(Inputs(spark, data_dir), cuts=[ALL_CUTS])
        .select(*ACCOUNT_DAY_KEY, ALL_CUTS)
        .dropna()
    )


def kpi_amc_out_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cut units attributed to the warehouse by reason code, per day, site and customer."""
    return (
        compute_order_metrics(Inputs(spark, data_dir), cuts=[AMC_CUTS])
        .select(*ACCOUNT_DAY_KEY, AMC_CUTS)
        .dropna()
    )


def kpi_avg_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days from order creation to dispatch, per day, site and customer."""
    return compute_order_metrics(Inputs(spark, data_dir)).filter(
        F.col("order_count") > 0
    )
