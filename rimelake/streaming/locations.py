"""Incrementally update the location master from partial, out-of-order deliveries.

A delivery's timestamp is that of its latest row, so an older delivery can still become the latest as
more of its rows arrive. Only rows from the day of a site's latest export can ever reach the master,
so only those rows are retained from older deliveries, in a candidates table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimelake.operators.frames import union_all
from rimelake.operators.joins import Lookup
from rimelake.operators.merge import get_affected_folders
from rimelake.operators.ranking import top_n_per_group
from rimelake.plans.job_log import MERGE, Job
from rimelake.plans.locations.master import (
    DELIVERY_KEY,
    LOCATION_MASTER,
    filter_created_on_export_day,
    with_site_partition,
)
from rimelake.session import cached
from rimelake.sources.schemas import SITE_KEY
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs
from rimelake.streaming.runner import run_stream

LOCATION_CANDIDATES = replace(LOCATION_MASTER, name="location_contenders")


def apply_deliveries(job: Job, staged: DataFrame) -> None:
    transaction = job.transaction
    valid_df = staged.filter(F.col("create_date").isNotNull()).withColumnRenamed(
        "create_date", "wms_create_dt"
    )
    with_audit_df = valid_df.withColumns(
        {"load_dt": job.stamp, "run_id": F.lit(job.run_id)}
    )
    with cached(with_site_partition(with_audit_df)) as incoming_df:
        master_folders, candidate_folders = (
            get_affected_folders(transaction, table, incoming_df)
            for table in (LOCATION_MASTER, LOCATION_CANDIDATES)
        )
        combined_df = union_all(
            [
                transaction.read(LOCATION_MASTER, master_folders),
                transaction.read(LOCATION_CANDIDATES, candidate_folders),
                incoming_df,
            ]
        )

        deliveries_df = combined_df.groupBy(*DELIVERY_KEY).agg(
            F.max("wms_create_dt").alias("exported_at")
        )
        latest_df = top_n_per_group(
            deliveries_df, SITE_KEY, [F.desc("exported_at"), "parsing_date"], 1, "place"
        )
        current_df = filter_created_on_export_day(
            Lookup(
                latest_df.withColumnRenamed("parsing_date", "leader"), SITE_KEY
            ).join_onto(combined_df)
        )
        is_latest_delivery = F.col("parsing_date") == F.col("leader")
        transaction.replace(
            LOCATION_MASTER, current_df.filter(is_latest_delivery), master_folders
        )
        transaction.replace(
            LOCATION_CANDIDATES,
            current_df.filter(~is_latest_delivery),
            candidate_folders,
        )
        job.log("Applied the batch's rows", MERGE, LOCATION_MASTER, incoming_df.count())


def stream_locations(
    store: Store, staged: DataFrame, poll_seconds: int | None = None
) -> StreamingQuery:
    return run_stream(store, "location_stream", staged, apply_deliveries, poll_seconds)


def describe_master(store: Store) -> DataFrame:
    """Return one row per site with its current delivery, row count and pallet position totals."""
    position_totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("total_pp", "used_pp", "available_pp")
    ]
    by_delivery = store.read(LOCATION_MASTER).groupBy(*DELIVERY_KEY)
    return by_delivery.agg(
        F.max("wms_create_dt").alias("wms_create_dt"),
        F.count("*").alias("location_rows"),
        *position_totals,
    )


def location_master_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged location rows and return a per-site summary of the location master."""
    store = Store.scratch(spark)
    stream_locations(store, Inputs(spark, data_dir).stream("location_stg"))
    return describe_master(store)
