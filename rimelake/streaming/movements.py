"""Incrementally update daily unit and pallet KPIs from the movement stream.

Movements can arrive days late, so there is no watermark to bound Spark's state. The target table
holds the state instead: each micro-batch's aggregates are added to the totals of the affected days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimelake.functions.numbers import total
from rimelake.operators.merge import merge_into
from rimelake.plans.job_log import MERGE, Job
from rimelake.plans.kpi.measures import PALLET_COUNT_EXPR
from rimelake.plans.kpi.movements import (
    ORDER,
    filter_kpi_movements,
    customer_id_or_default,
    unit_totals,
)
from rimelake.sources.schemas import (
    ACCOUNT_KEY,
    ACCOUNT_DAY_KEY,
    SITE_DAY_KEY,
    TOTAL,
    columns_ddl,
)
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs
from rimelake.streaming.runner import run_stream

_SUM_COLUMNS = ["current_units", "out_units", "in_units", "unrounded_out_pallets"]

RUNNING_KPIS = Table(
    "running_kpis",
    f"report_date date, {columns_ddl(ACCOUNT_KEY, 'string')}, movements bigint, {columns_ddl(_SUM_COLUMNS, TOTAL)}, out_pallets bigint",
    partition_by=("report_date",),
)


def add_movements(job: Job, movements: DataFrame) -> None:
    outbound_pallets = total(
        F.expr(PALLET_COUNT_EXPR), F.col("ref_type") == ORDER
    ).alias("unrounded_out_pallets")
    grouped = filter_kpi_movements(movements).groupBy(
        *SITE_DAY_KEY, customer_id_or_default()
    )
    batch_totals_df = grouped.agg(
        F.count("*").alias("movements"), *unit_totals(), outbound_pallets
    )
    merged_df = merge_into(
        job.transaction, RUNNING_KPIS, batch_totals_df, _merge_running_totals
    )
    job.log("Added the batch to its groups", MERGE, RUNNING_KPIS, merged_df.count())


def _merge_running_totals(
    existing_df: DataFrame, batch_totals_df: DataFrame
) -> DataFrame:
    grouped = (
        existing_df.drop("out_pallets")
        .unionByName(batch_totals_df)
        .groupBy(*ACCOUNT_DAY_KEY)
    )
    totals_df = grouped.agg(
        *(F.sum(name).alias(name) for name in ["movements", *_SUM_COLUMNS])
    )
    return totals_df.withColumn("out_pallets", F.round("unrounded_out_pallets"))


def stream_movements(
    store: Store, movements: DataFrame, poll_seconds: int | None = None
) -> StreamingQuery:
    return run_stream(store, "movement_stream", movements, add_movements, poll_seconds)


def kpi_movement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all movements and return the running KPI table."""
    store = Store.scratch(spark)
    stream_movements(store, Inputs(spark, data_dir).stream("inventory_consolidated"))
    return store.read(RUNNING_KPIS).drop("unrounded_out_pallets")
