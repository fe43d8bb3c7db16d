"""Restate occupancy, system KPIs and metrics together to account for late-arriving movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.joins import Lookup
from rimelake.plans.job_log import logged_job
from rimelake.plans.kpi.adjustments import ADJUSTED_LOT_KEY, get_adjustment_postings
from rimelake.plans.kpi.movements import (
    ADJUSTMENT_IN,
    ADJUSTMENT_OUT,
    is_late,
    movement_day,
)
from rimelake.plans.kpi.nightly import compute_control_totals, refresh_kpis
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import SITE_KEY, SITE_DAY_KEY
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs


def find_affected_site_days(inputs: Inputs, report_scope: Scope) -> Scope:
    """Return the site-days affected by late-arriving movements reported within `report_scope`.

    A movement affects its own movement date. An adjustment also affects its posting dates.
    """
    late_movements = report_scope.restrict(
        inputs.table("inventory_consolidated")
    ).filter(is_late())
    lots = (
        late_movements.filter(F.col("ref_type").isin(ADJUSTMENT_IN, ADJUSTMENT_OUT))
        .select(*ADJUSTED_LOT_KEY)
        .distinct()
    )
    lots = Lookup(lots, ADJUSTED_LOT_KEY)
    postings = report_scope.partner_filter(lots.rows, "hdr_internal_id")(
        get_adjustment_postings(inputs)
    )
    posting_days = lots.join_onto(postings, "left_semi").select(*SITE_DAY_KEY)
    return Scope.of_site_days(
        posting_days.union(late_movements.select(movement_day(), *SITE_KEY))
    )


def restate_late_movements(
    store: Store,
    inputs: Inputs,
    report_scope: Scope | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Recompute all three tables for the site-days from `find_affected_site_days`, and return those site-days.

    `report_scope` defaults to yesterday. Rows for other sites and days are unchanged, and restated
    KPI rows keep their creation audit columns.
    """
    with logged_job(store, "LATE_RESTATEMENT", run_id) as job:
        affected_scope = find_affected_site_days(
            inputs, report_scope or Scope.yesterday()
        )
        refresh_kpis(job, inputs, affected_scope)
    return affected_scope.site_days.rows


def kpi_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay history in two runs (on-time movements, then late ones) and return the control totals after each."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    on_time_inputs = inputs.replacing(
        inventory_consolidated=inputs.table("inventory_consolidated").filter(~is_late())
    )
    with logged_job(store, "NIGHTLY_KPIS", "1") as job:
        refresh_kpis(job, on_time_inputs, Scope())
    first_snapshot = store.snapshot()
    restated = restate_late_movements(store, inputs, Scope(), "2")

    runs = compute_control_totals(
        first_snapshot, restated.limit(0)
    ), compute_control_totals(store.snapshot(), restated)
    first, second = (
        totals.select(F.lit(run_no).alias("run_no"), "*")
        for run_no, totals in enumerate(runs, start=1)
    )
    has_rows = F.col("occupancy_rows") + F.col("staged_rows") + F.col("kpi_rows") > 0
    return first.union(second).filter(has_rows).withColumnRenamed("listed", "restated")
