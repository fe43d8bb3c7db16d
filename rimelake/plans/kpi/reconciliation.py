"""Reconciliation checks for the KPI table: excluded volume, site capacity and legacy definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.numbers import total
from rimelake.operators.joins import Lookup
from rimelake.plans.kpi.adjustments import ALL_ADJUSTED, compute_adjustment_metrics
from rimelake.plans.kpi.measures import OCCUPANCY_COUNT_EXPR
from rimelake.plans.kpi.movements import (
    NO_CUSTOMER,
    STORAGE,
    filter_kpi_movements,
    customer_id_or_default,
    unit_totals,
)
from rimelake.plans.kpi.orders import hours_to_days, get_shipped_orders
from rimelake.plans.kpi.system import get_site_capacity
from rimelake.sources.schemas import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    SITE_KEY,
    SITE_DAY_KEY,
)
from rimelake.sources.tables import Inputs


def kpi_unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume that has no customer-level KPI row because its customer is missing or unlisted."""
    inputs = Inputs(spark, data_dir)
    by_account = filter_kpi_movements(inputs.table("inventory_consolidated")).groupBy(
        *SITE_KEY, customer_id_or_default()
    )
    volumes = by_account.agg(
        F.count("*").alias("movements"),
        F.count_distinct("report_date").alias("active_days"),
        *unit_totals(),
    )
    has_customer = F.col("customer_id") != NO_CUSTOMER
    known_accounts = (
        inputs.table("customerinfo")
        .filter(has_customer)
        .select(*ACCOUNT_KEY)
        .distinct()
    )
    reason = F.when(has_customer, "unlisted").otherwise("no_customer").alias("reason")
    measures = ["movements", "active_days", "current_units", "out_units", "in_units"]
    return volumes.join(known_accounts, ACCOUNT_KEY, "left_anti").select(
        *ACCOUNT_KEY, reason, *measures
    )


def kpi_capacity_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily occupancy with its stated capacity and latest racked pallet place count."""
    inputs = Inputs(spark, data_dir)
    stock = filter_kpi_movements(inputs.table("inventory_consolidated")).filter(
        F.col("ref_type") == STORAGE
    )
    occupancy = stock.groupBy(*SITE_DAY_KEY).agg(
        total(F.expr(OCCUPANCY_COUNT_EXPR)).alias("occupancy")
    )

    by_delivery = inputs.table("location_stg").groupBy(*SITE_KEY, "parsing_date")
    pallet_places = by_delivery.agg(F.sum("total_pp").alias("places"))
    racked_places = pallet_places.groupBy(*SITE_KEY).agg(
        F.max_by("places", "parsing_date").alias("racked_places")
    )

    capacity = F.col("pallet_capacity")
    utilisation = F.when(
        capacity > 0, F.col("occupancy").cast("double") / capacity
    ).alias("utilisation")
    sites = Lookup(
        get_site_capacity(inputs.table("facilityinfo")).join(
            racked_places, SITE_KEY, "full_outer"
        ),
        SITE_KEY,
    )
    return sites.join_onto(occupancy, "left").select(
        *SITE_DAY_KEY, "occupancy", capacity, utilisation, "racked_places"
    )


def kpi_legacy_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lead time and adjusted units under the current and legacy definitions, to reconcile a migration.

    Legacy reports summed the distinct lead times instead of averaging, and excluded the units
    that were adjusted out of stock.
    """
    inputs = Inputs(spark, data_dir)
    by_lead_time = (
        get_shipped_orders(inputs)
        .filter("is_dispatched")
        .groupBy(*ACCOUNT_DAY_KEY, "hours")
    )
    lead_time_totals = by_lead_time.agg(
        F.sum("hours").alias("all_hours"), F.count("hours").alias("orders")
    )
    lead_times = lead_time_totals.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.try_divide(hours_to_days(F.sum("all_hours")), F.sum("orders")).alias(
            "avg_lead_time"
        ),
        hours_to_days(F.sum("hours")).alias("legacy_lead_time"),
    )
    legacy_adjusted_units = F.abs("total_adjusted_units_plus").alias(
        "legacy_adjusted_units"
    )
    adjustments = compute_adjustment_metrics(inputs, [ALL_ADJUSTED])
    adjusted_units = adjustments.select(
        *ACCOUNT_DAY_KEY, "total_adjusted_units", legacy_adjusted_units
    )
    return lead_times.join(adjusted_units, ACCOUNT_DAY_KEY, "full_outer")
