"""Truck turn and dwell times, computed by joining the appointment feed with gate and door events.

*Dwell time* runs from a truck's arrival to its departure, and *turn time* from docking to departure.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import timestamp_literal
from rimelake.plans.job_log import MERGE, logged_job
from rimelake.plans.kpi.kpi_table import (
    DOCK_COLUMNS,
    KPI_TABLE,
    merge_kpis,
    with_billing_ids,
)
from rimelake.plans.kpi.manual import DOCK_MEASURES
from rimelake.plans.kpi.movements import NO_CUSTOMER
from rimelake.plans.scope import Scope
from rimelake.plans.wms.docks import GRACE_PERIOD, is_overdue, get_latest_appointments
from rimelake.plans.wms.staging import build_staged_store, staging_table
from rimelake.session import materialize
from rimelake.sources.schemas import ACCOUNT_DAY_KEY, SITE_KEY
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs

DOCKED = "DOCKED"
DEPARTED = "DEPARTED"
DEPRIORITIZED = "DEPRIORITIZED"

_APPOINTMENT_KEY = [*SITE_KEY, "appointment_id"]
_LOAD_DIMENSIONS = ["direction", "load_type"]

# Maps each dock measure in the KPI table to the column it sums and its load type filter (None for all).
_DOCK_SUMS = {
    "loads_total": ("loads", None),
    "no_show_appointments": ("no_shows", None),
    "late_appointments": ("late_loads", None),
    "total_turn_time": ("turn_minutes", None),
    "total_dwell_time": ("dwell_minutes", None),
    **{
        f"loads_{load_type.lower()}{suffix}": (measure, load_type)
        for load_type in ("LIVE", "DROP", "RAIL")
        for suffix, measure in [
            ("", "loads"),
            ("_late", "late_loads"),
            ("_not_turned_ot", "slow_turns"),
            ("_late_ntot", "late_slow_turns"),
            ("_deprioritized", "deprioritized_loads"),
        ]
    },
    "loads_floor_loaded": ("loads", "FLOOR"),
    "floor_loads_ntot": ("slow_turns", "FLOOR"),
    "floor_loads_late_ntot": ("late_slow_turns", "FLOOR"),
    "floor_loads_deprioritized": ("deprioritized_loads", "FLOOR"),
}


@dataclass(frozen=True)
class DockRules:
    """Dock thresholds: an arrival delayed by more than `grace_period` is late, and a turn over `turn_limit` is slow."""

    as_of: datetime
    grace_period: timedelta = GRACE_PERIOD
    turn_limit: timedelta = timedelta(minutes=120)


def compute_turn_times(
    appointments_df: DataFrame,
    dock_events_df: DataFrame,
    rules: DockRules,
    scope: Scope = Scope(),
) -> DataFrame:
    """Aggregate load counts and durations by scheduled day, account, direction and load type.

    An appointment counts as a load once it has an arrival, a docking or a departure. Its durations are
    included only if it has all three in that order. Events are aggregated to the first docking and the
    last departure before the join with appointments.
    """
    event_type = F.col("event_type")
    event_time = F.col("event_date")
    visits_df = (
        dock_events_df.dropna(subset=["appointment_id", "event_date"])
        .groupBy(*_APPOINTMENT_KEY)
        .agg(
            F.min(F.when(event_type == DOCKED, event_time)).alias("docking"),
            F.max(F.when(event_type == DEPARTED, event_time)).alias("departure"),
            F.bool_or(event_type == DEPRIORITIZED).alias("was_deprioritized"),
        )
    )
    latest_df = scope.restrict(
        get_latest_appointments(appointments_df).dropna(subset="appointment_id")
    )
    joined_df = latest_df.join(visits_df, _APPOINTMENT_KEY, "left").fillna(
        NO_CUSTOMER, ["customer_id", *_LOAD_DIMENSIONS]
    )

    arrival = F.col("arrival_date")
    docking = F.col("docking")
    departure = F.col("departure")
    is_load = F.coalesce(arrival, docking, departure).isNotNull()
    is_late = arrival - F.col("scheduled_date") > rules.grace_period
    has_valid_times = (arrival <= docking) & (docking <= departure)
    is_slow = has_valid_times & (departure - docking > rules.turn_limit)
    is_past_due = is_overdue(timestamp_literal(rules.as_of))

    def sum_minutes_to_departure(start_time: Column) -> Column:
        microseconds = F.call_function(
            "div", departure - start_time, F.expr("INTERVAL '0.000001' SECOND")
        )
        return (
            F.zeroifnull(
                F.sum(F.when(has_valid_times, microseconds.cast("decimal(20,0)")))
            ).cast("double")
            / 60e6
        )

    return joined_df.groupBy(*ACCOUNT_DAY_KEY, *_LOAD_DIMENSIONS).agg(
        F.count_if(is_load).alias("loads"),
        F.count_if(~is_load & is_past_due).alias("no_shows"),
        F.count_if(~is_load & ~is_past_due).alias("pending"),
        F.count_if(is_late).alias("late_loads"),
        F.count_if(is_load & F.col("was_deprioritized")).alias("deprioritized_loads"),
        F.count_if(has_valid_times).alias("timed_loads"),
        sum_minutes_to_departure(arrival).alias("dwell_minutes"),
        sum_minutes_to_departure(docking).alias("turn_minutes"),
        F.count_if(is_slow).alias("slow_turns"),
        F.count_if(is_slow & is_late).alias("late_slow_turns"),
    )


def pivot_dock_measures(turn_times_df: DataFrame) -> DataFrame:
    """Pivot `compute_turn_times` output into inbound and outbound dock KPIs, per customer and as a site total."""

    def sum_measure(direction: str, measure: str, load_type: str | None) -> Column:
        condition = F.col("direction") == direction
        if load_type:
            condition &= F.col("load_type") == load_type
        return F.zeroifnull(F.sum(F.when(condition, F.col(measure))))

    direction_aggs = [
        F.struct(
            *(
                sum_measure(direction, *_DOCK_SUMS[name]).alias(name)
                for name in DOCK_MEASURES
            )
        ).alias(column)
        for direction, column in DOCK_COLUMNS.items()
    ]
    rollup_customer_id = F.explode(
        F.array_distinct(F.array("customer_id", F.lit(NO_CUSTOMER)))
    )
    return (
        turn_times_df.withColumn("customer_id", rollup_customer_id)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*direction_aggs)
    )


def merge_dock_kpis(
    store: Store,
    inputs: Inputs,
    rules: DockRules,
    scope: Scope = Scope(),
    run_id: str | None = None,
) -> DataFrame:
    """Upsert dock measures for the staged appointments into the KPI table and return the `compute_turn_times` output.

    Columns owned by other jobs are preserved. Billing IDs default to '-' if the customer table is missing.
    """
    with logged_job(store, "DOCK_KPIS", run_id) as job:
        appointments_df = store.read(staging_table("APPOINTMENT"))
        turn_times_df = materialize(
            compute_turn_times(
                appointments_df, inputs.table("dock_events"), rules, scope
            )
        )
        kpis_df = pivot_dock_measures(turn_times_df)
        if inputs.has("customerinfo"):
            kpis_df = with_billing_ids(kpis_df, inputs.table("customerinfo"))
        else:
            kpis_df = kpis_df.withColumn("sap_customer_id", F.lit(NO_CUSTOMER))
        job.log(
            "Merged the dock figures",
            MERGE,
            KPI_TABLE,
            merge_kpis(job, kpis_df).count(),
        )
    return turn_times_df


def kpi_dock_turn_times(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2023, 11, 20)
) -> DataFrame:
    """Compute loads, no-shows, and turn and dwell times for all landed appointments, evaluated at `as_of`."""
    return merge_dock_kpis(
        build_staged_store(spark, data_dir, "APPOINTMENT"),
        Inputs(spark, data_dir),
        DockRules(as_of),
    )
