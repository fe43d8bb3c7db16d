"""Compute dock KPIs from the appointment feed, covering the load counts that manually entered KPIs leave at 0."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import timestamp_literal
from rimelake.plans.kpi.movements import customer_id_or_default
from rimelake.plans.wms.flatten import (
    APPOINTMENT_FIELDS,
    explode_entries,
    read_landed_records,
    with_fields,
)
from rimelake.sources.schemas import SITE_KEY

GRACE_PERIOD = timedelta(minutes=30)
NO_SHOW_AFTER = timedelta(hours=24)


def get_latest_appointments(records: DataFrame) -> DataFrame:
    """Return the latest version of each appointment, with its scheduled day as `report_date`.

    Appointments whose latest version has no scheduled time are dropped.
    """
    versions = with_fields(
        explode_entries(records, "APPOINTMENT", "place"), *APPOINTMENT_FIELDS
    )
    fallback_key = F.when(F.isnull("appointment_id"), F.struct("path", "place"))
    latest = F.max_by(
        F.struct(*APPOINTMENT_FIELDS), F.struct("modified_at", "path", "place")
    ).alias("latest")
    appointments = (
        versions.groupBy(*SITE_KEY, "appointment_id", fallback_key)
        .agg(latest)
        .select(*SITE_KEY, "latest.*")
    )
    return appointments.dropna(subset="scheduled_date").withColumn(
        "report_date", F.col("scheduled_date").cast("date")
    )


def is_overdue(as_of: Column) -> Column:
    """Return whether `as_of` is more than `NO_SHOW_AFTER` past the appointment's scheduled time."""
    return as_of - F.col("scheduled_date") > NO_SHOW_AFTER


def compute_dock_kpis(
    records: DataFrame, as_of: datetime, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Count inbound and outbound loads per scheduled day, site and customer, for sites without a gate log.

    An appointment counts as a load once it has an arrival time, and as late if that is more than
    `grace_period` after the scheduled time. An overdue appointment with no arrival is a no-show.
    """
    has_arrived = F.isnotnull("arrival_date")
    load_type = F.col("load_type")
    is_late = F.col("arrival_date") - F.col("scheduled_date") > grace_period
    is_no_show = ~has_arrived & is_overdue(timestamp_literal(as_of))
    conditions = {
        "loads_total": has_arrived,
        "no_show_appointments": is_no_show,
        "late_appointments": is_late,
    }
    for type_name in ("live", "drop", "rail"):
        conditions[f"loads_{type_name}"] = has_arrived & (
            load_type == type_name.upper()
        )
        conditions[f"loads_{type_name}_late"] = is_late & (
            load_type == type_name.upper()
        )
    conditions["loads_floor_loaded"] = has_arrived & (load_type == "FLOOR")

    counts = [
        F.count_if(condition & (F.col("direction") == direction.upper())).alias(
            f"{direction}_{name}"
        )
        for direction in ("in", "out")
        for name, condition in conditions.items()
    ]
    return (
        get_latest_appointments(records)
        .groupBy("report_date", *SITE_KEY, customer_id_or_default())
        .agg(*counts)
    )


def kpi_dock_appointments(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2023, 11, 20)
) -> DataFrame:
    """Count loads, late arrivals and no-shows by direction and load type, per day, site and customer."""
    return compute_dock_kpis(read_landed_records(spark, data_dir, "APPOINTMENT"), as_of)
