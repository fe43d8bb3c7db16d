"""Nightly KPI pipeline for the sites that reported data."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.numbers import total
from rimelake.operators.frames import union_all
from rimelake.plans.job_log import Job, logged_job
from rimelake.plans.kpi.adjustments import ALL_ADJUSTED, AMC_ADJUSTED
from rimelake.plans.kpi.kpi_table import KPI_TABLE
from rimelake.plans.kpi.metrics import (
    METRIC_LABEL_COLUMN,
    METRIC_STAGING,
    build_kpi_table,
)
from rimelake.plans.kpi.movements import (
    NO_CUSTOMER,
    ORDER,
    RECEIPT,
    STORAGE,
    select_dated_movements,
    is_late,
    movement_day,
)
from rimelake.plans.kpi.occupancy import OCCUPANCY, load_occupancy
from rimelake.plans.kpi.orders import ALL_CUTS, AMC_CUTS
from rimelake.plans.parallel import run_in_parallel
from rimelake.plans.scope import Scope
from rimelake.session import cached
from rimelake.sources.schemas import SITE_KEY, SITE_DAY_KEY
from rimelake.sources.store import Snapshot, Store
from rimelake.sources.tables import Inputs

_MAX_DAYS_TO_MATERIALIZE = 7


def build_site_worklist(
    movements: DataFrame, report_scope: Scope = Scope()
) -> DataFrame:
    """Return movement counts and the earliest event date per report date and trimmed site key."""
    dated = movements.filter(F.col("report_date").isNotNull())
    grouped = report_scope.restrict(
        dated.withColumns({name: F.trim(name) for name in SITE_KEY})
    ).groupBy(*SITE_DAY_KEY)
    return grouped.agg(
        F.count("*").alias("movements"),
        F.count_if(is_late()).alias("late_movements"),
        F.min(movement_day()).alias("earliest_day"),
    )


def run_nightly(
    store: Store,
    inputs: Inputs,
    report_scope: Scope | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load occupancy, system KPIs and metrics for sites that reported in `report_scope` (default: yesterday).

    Each step processes all sites in one batch. Every step is an idempotent overwrite or merge, so an
    interrupted run is safe to retry. Returns the days and sites processed.
    """
    with logged_job(store, "NIGHTLY_KPIS", run_id) as job:
        scope = Scope.of_site_days(
            build_site_worklist(
                inputs.table("inventory_consolidated"),
                report_scope or Scope.yesterday(),
            )
        )
        refresh_kpis(job, inputs, scope)
    return scope.site_days.rows


def refresh_kpis(job: Job, inputs: Inputs, scope: Scope) -> None:
    """Recompute occupancy, system KPIs and metrics for `scope`.

    When the scope covers only a few days, the steps share cached movements. For larger scopes, separate
    scans are faster because each step reads only the columns and movement types it needs.
    """
    store = job.transaction.store
    if scope.site_days:
        job.log(
            "Found the days and sites to compute", rows=scope.site_days.rows.count()
        )
    with ExitStack() as stack:
        movements = inputs.table("inventory_consolidated")
        if scope.days is not None and len(scope.days) <= _MAX_DAYS_TO_MATERIALIZE:
            movements = stack.enter_context(
                cached(
                    select_dated_movements(
                        movements, STORAGE, ORDER, RECEIPT, scope=scope
                    )
                )
            )
        steps = {
            "occupancy": lambda: load_occupancy(store, movements, scope, job.run_id),
            "KPI table": lambda: build_kpi_table(
                store, inputs, scope, job.run_id, movements
            ),
        }
        run_in_parallel(store.spark, steps)


def compute_control_totals(snapshot: Snapshot, worklist: DataFrame) -> DataFrame:
    """Total the stored occupancy, staged metrics and KPIs per day and site. `listed` flags those in `worklist`."""
    occupancy = snapshot.read(OCCUPANCY).select(*SITE_DAY_KEY, "lpn_occupancy_total")
    staged = snapshot.read(METRIC_STAGING).select(*SITE_DAY_KEY, METRIC_LABEL_COLUMN)
    is_customer_row = F.col("customer_id") != NO_CUSTOMER
    measures = ["out_units", ALL_CUTS, ALL_ADJUSTED, AMC_CUTS, AMC_ADJUSTED]
    kpis = snapshot.read(KPI_TABLE).select(*SITE_DAY_KEY, "customer_id", *measures)
    combined = union_all(
        [worklist.withColumn("listed", F.lit(True)), occupancy, staged, kpis]
    )
    return combined.groupBy(*SITE_DAY_KEY).agg(
        (F.count("listed") > 0).alias("listed"),
        F.count("lpn_occupancy_total").alias("occupancy_rows"),
        total("lpn_occupancy_total").alias("lpn_occupancy_total"),
        F.count(METRIC_LABEL_COLUMN).alias("staged_rows"),
        F.count("customer_id").alias("kpi_rows"),
        total("out_units", is_customer_row).alias("out_units"),
        F.zeroifnull(F.sum(F.when(is_customer_row, F.col(ALL_CUTS)))).alias(ALL_CUTS),
        total(ALL_ADJUSTED, is_customer_row).alias(ALL_ADJUSTED),
        F.zeroifnull(F.sum(F.when(is_customer_row, F.col(AMC_CUTS)))).alias(AMC_CUTS),
        total(AMC_ADJUSTED, is_customer_row).alias(AMC_ADJUSTED),
    )


def summarize_run(store: Store, worklist: DataFrame) -> DataFrame:
    """Return the main control totals for each day and site in `worklist`."""
    totals = compute_control_totals(store.snapshot(), worklist)
    return totals.filter("listed").drop("listed", "staged_rows", AMC_CUTS, AMC_ADJUSTED)


def kpi_site_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites that reported each day, with their late movement count and earliest event date."""
    return build_site_worklist(Inputs(spark, data_dir).table("inventory_consolidated"))


def kpi_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline for all days against an empty store and return its control totals."""
    store = Store.scratch(spark)
    return summarize_run(store, run_nightly(store, Inputs(spark, data_dir), Scope()))
