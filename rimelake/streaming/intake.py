"""Streaming ingestion of landed files: XML into silver records, flash reports into the flash table.

Each micro-batch is cached during processing, since every action would otherwise re-read its files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimelake.functions.dates import head_office_today
from rimelake.operators.frames import union_all
from rimelake.plans.job_log import Job
from rimelake.plans.uploads.flash import FLASH_TABLE, new_records, with_site_and_kind
from rimelake.plans.uploads.routing import FLASH_AREA, route_new_uploads
from rimelake.plans.wms.backlog import (
    BATCH_LIMITS,
    REGULAR,
    SNAPSHOT,
    iter_file_batches,
)
from rimelake.plans.wms.conversion import (
    PROCESSED_FILES,
    SILVER,
    convert_files,
    new_entry_count,
    silver_partition_date,
)
from rimelake.plans.wms.parsing import PARSED
from rimelake.session import cached
from rimelake.sources.files import stream_folder
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs
from rimelake.streaming.runner import run_stream

SNAPSHOT_FOLDERS = "Processed/*/*/*/*/SNAPSHOT"


def xml_landing_stream(
    spark: SparkSession, root: str, limits: Mapping[str, int] = BATCH_LIMITS
) -> DataFrame:
    """Stream the XML files under `root`, limiting each micro-batch to a few of the large snapshot files."""
    snapshots_df = stream_folder(spark, root, limits[SNAPSHOT], below=SNAPSHOT_FOLDERS)
    regular_df = stream_folder(spark, root, limits[REGULAR], skip=SNAPSHOT_FOLDERS)
    return regular_df.unionByName(snapshots_df)


def stream_xml_files(
    store: Store,
    files: DataFrame,
    poll_seconds: int | None = None,
    limits: Mapping[str, int] | None = None,
) -> StreamingQuery:
    """Convert XML files as they land, splitting each micro-batch into bounded sub-batches.

    Sub-batches are capped by file count and total bytes, or by the per-class file counts in `limits`.
    Each is committed separately, so a replayed micro-batch skips the files of completed sub-batches.
    """

    def process_batch(job: Job, batch_df: DataFrame) -> None:
        with cached(batch_df, StorageLevel.DISK_ONLY):
            for sub_batch_df in iter_file_batches(batch_df, limits):
                with cached(sub_batch_df, StorageLevel.DISK_ONLY):
                    convert_files(store, sub_batch_df, run_id=job.run_id)

    return run_stream(store, "xml_intake", files, process_batch, poll_seconds)


def describe_xml_intake(store: Store) -> DataFrame:
    """Summarize file count, raw bytes and written entry count by day, interface and status."""
    group_keys = ["parsing_day", "interface", "status"]
    entries_df = store.read(SILVER).select(
        silver_partition_date(), "interface", F.lit(PARSED), new_entry_count()
    )
    combined_df = union_all(
        [
            store.read(PROCESSED_FILES).select(*group_keys, "raw_bytes"),
            entries_df.toDF(*group_keys, "entries"),
        ]
    )
    return combined_df.groupBy(*group_keys).agg(
        F.count("raw_bytes").alias("files"),
        F.sum("raw_bytes").alias("raw_bytes"),
        F.zeroifnull(F.sum("entries")).alias("entries"),
    )


def take_flash_uploads(job: Job, uploads_df: DataFrame) -> None:
    """Route new uploads and append the cleaned records from new reports to the flash table."""
    with cached(uploads_df):
        route_new_uploads(job, uploads_df, FLASH_AREA)
        with new_records(job, uploads_df) as records_df:
            output_df = records_df.withColumn("load_day", F.lit(head_office_today()))
            job.insert(FLASH_TABLE, output_df, "Loaded the records", rebalance=False)


def stream_flash_uploads(
    store: Store, uploads_df: DataFrame, poll_seconds: int | None = None
) -> StreamingQuery:
    return run_stream(
        store, "flash_intake", uploads_df, take_flash_uploads, poll_seconds
    )


def describe_flash_intake(store: Store) -> DataFrame:
    """Summarize the ingested flash records by the site and kind of their source file."""
    total_exprs = [
        F.sum(
            sum(
                F.zeroifnull(f"{flow}_{measure}")
                for flow in ("current", "inbound", "outbound")
            )
        ).alias(measure)
        for measure in ("pallets", "cases", "gross_weight")
    ]
    return (
        with_site_and_kind(store.read(FLASH_TABLE))
        .groupBy("site", "kind")
        .agg(
            F.count_distinct("path").alias("files"),
            F.count("*").alias("records"),
            F.min("report_date").alias("first_report_date"),
            F.max("report_date").alias("last_report_date"),
            *total_exprs,
        )
    )


def xml_intake_stream(
    spark: SparkSession, data_dir: str, limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Ingest all landed XML files and return a summary of converted and rejected files."""
    store = Store.scratch(spark)
    stream_xml_files(
        store,
        Inputs(spark, data_dir).stream("xml_files", spread_by="path"),
        limits=limits,
    )
    return describe_xml_intake(store)


def flash_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads and return a summary of the flash table."""
    store = Store.scratch(spark)
    stream_flash_uploads(
        store, Inputs(spark, data_dir).stream("upload_files", spread_by="path")
    )
    return describe_flash_intake(store)
