"""System KPI job: compute daily measures for each known customer and upsert them into the KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.joins import Lookup
from rimelake.plans.job_log import MERGE, UPDATE, logged_job
from rimelake.plans.kpi.kpi_table import (
    KPI_KEY,
    KPI_TABLE,
    merge_kpis,
    with_billing_ids,
)
from rimelake.plans.kpi.measures import (
    HEADLINE_MEASURES,
    PICK_MEASURES,
    label_site_totals,
    aggregate_daily_measures,
)
from rimelake.plans.kpi.movements import filter_kpi_movements, is_late
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import SITE_KEY
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs


def get_site_capacity(facilities: DataFrame) -> DataFrame:
    """Return the maximum listed pallet capacity for each site."""
    return facilities.groupBy(*SITE_KEY).agg(
        F.max("pallet_capacity").alias("pallet_capacity")
    )


def merge_system_kpis(
    store: Store,
    movements: DataFrame,
    customers: DataFrame,
    facilities: DataFrame | None,
    scope: Scope,
    run_id: str | None = None,
) -> None:
    """Compute the KPI rows for `scope` and merge them into the KPI table.

    If `facilities` is provided, also set each row's site capacity; otherwise keep the stored value.
    """
    with logged_job(store, "SYSTEM_KPIS", run_id) as job:
        measures = aggregate_daily_measures(
            filter_kpi_movements(movements, scope), HEADLINE_MEASURES + PICK_MEASURES
        )
        kpis = with_billing_ids(label_site_totals(measures), customers)
        if facilities is not None:
            capacity = get_site_capacity(facilities).withColumnRenamed(
                "pallet_capacity", "current_pallet_capacity"
            )
            kpis = Lookup(capacity, SITE_KEY).join_onto(kpis, "left")
        merged_count = merge_kpis(job, kpis, scope=scope).count()
        job.log("Merged the system KPIs", MERGE, KPI_TABLE, merged_count)
        if facilities is not None:
            job.log(
                "Set the pallet capacity of the merged rows",
                UPDATE,
                KPI_TABLE,
                merged_count,
            )


def restate_late_days(
    store: Store,
    movements: DataFrame,
    customers: DataFrame,
    facilities: DataFrame | None,
    report_scope: Scope,
    run_id: str | None = None,
) -> None:
    """Recompute only the site-days affected by late-arriving movements reported within `report_scope`."""
    late_movements = filter_kpi_movements(
        report_scope.restrict(movements).filter(is_late())
    )
    merge_system_kpis(
        store,
        movements,
        customers,
        facilities,
        Scope.of_site_days(late_movements),
        run_id,
    )


def kpi_system_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock, outbound and inbound KPIs per site and customer, as stored in the KPI table."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    movements = inputs.table("inventory_consolidated")
    customers = inputs.table("customerinfo")
    merge_system_kpis(
        store, movements, customers, inputs.table("facilityinfo"), Scope()
    )
    return store.read(KPI_TABLE).select(
        *KPI_KEY, *HEADLINE_MEASURES, "current_pallet_capacity"
    )


def kpi_late_rows_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay history in two runs (on-time movements, then late ones) to show which rows are restated."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    movements = inputs.table("inventory_consolidated")
    customers = inputs.table("customerinfo")
    merge_system_kpis(
        store, movements.filter(~is_late()), customers, None, Scope(), run_id="1"
    )
    restate_late_days(store, movements, customers, None, Scope(), run_id="2")
    run_columns = [F.col(name).cast("int") for name in ("created_run", "updated_run")]
    measures = ["current_units", "in_units", "out_units", "out_total_orders"]
    return store.read(KPI_TABLE).select(*KPI_KEY, *measures, *run_columns)
