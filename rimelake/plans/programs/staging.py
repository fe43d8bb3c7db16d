"""Load landed payloads into the append-only program staging table, and build staging reports."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimelake.functions import json_text
from rimelake.operators.frames import build_date_spine, with_computed_columns
from rimelake.plans.job_log import logged_job
from rimelake.plans.programs.events import (
    BOOLEAN_KEYS,
    CUSTOMER,
    FACILITY,
    NESTED_JSON_KEYS,
    NOT_JSON,
    PROGRAM_ID,
    TEXT_KEYS,
    column_names,
    parse_events,
    program_events,
    quarantine_invalid_messages,
)
from rimelake.plans.programs.landing import (
    LANDED_PAYLOADS,
    land_events,
    landing_facility,
)
from rimelake.plans.progress import mark_loaded, get_pending_folders
from rimelake.session import cached
from rimelake.sources.schemas import columns_ddl
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

AUDIT_TIMESTAMP_COLUMNS = ["au_created_date", "au_updated_date"]

PROGRAM_STAGING = Table(
    "program_staging",
    f"""message_id bigint, {columns_ddl(column_names(TEXT_KEYS, NESTED_JSON_KEYS), "string")},
    {columns_ddl(column_names(BOOLEAN_KEYS), "boolean")}, {columns_ddl(AUDIT_TIMESTAMP_COLUMNS, "timestamp_ntz")}""",
)

# Capture malformed JSON lines in the corrupt record column, `body`.
_LANDED_WITH_CORRUPT_RECORDS = replace(
    LANDED_PAYLOADS,
    schema=f"{LANDED_PAYLOADS.schema}, body string",
    options={"columnNameOfCorruptRecord": "body"},
)


def with_staging_columns(df: DataFrame) -> DataFrame:
    """Add a column for each standard key of the `payload` node. Key matching is case-sensitive."""
    nodes_df = with_computed_columns(
        df, nodes=json_text.object_to_map(F.col("payload"))
    )
    texts_df = nodes_df.withColumn(
        "texts", F.transform_values("nodes", lambda _, node: json_text.as_text(node))
    )
    flattened_df = texts_df.selectExpr(
        "*",
        *(f"texts['{key}'] AS {key.lower()}" for key in TEXT_KEYS + NESTED_JSON_KEYS),
    )
    boolean_columns = {
        key.lower(): json_text.as_boolean(F.col("nodes")[key]) for key in BOOLEAN_KEYS
    }
    return flattened_df.withColumns(boolean_columns).drop("nodes", "texts")


def load_program_staging(
    store: Store, days: Collection[date] | None = None, run_id: str | None = None
) -> int:
    """Append pending landed payloads to staging, optionally filtered to `days`. Return the inserted row count."""
    with logged_job(store, "PROGRAM_STAGING", run_id) as job:
        transaction = job.transaction
        folders = get_pending_folders(
            transaction, LANDED_PAYLOADS, PROGRAM_STAGING, days
        )
        if not folders:
            job.log("No files found")
            return 0
        mark_loaded(transaction, PROGRAM_STAGING, folders)
        with cached(
            _parse_landed_lines(transaction.read(_LANDED_WITH_CORRUPT_RECORDS, folders))
        ) as parsed_df:
            quarantine_invalid_messages(job, parsed_df)
            staging_df = with_staging_columns(
                parsed_df.filter(F.col("reason").isNull())
            )
            timestamped_df = staging_df.withColumns(
                dict.fromkeys(AUDIT_TIMESTAMP_COLUMNS, job.stamp)
            )
            return job.insert(PROGRAM_STAGING, timestamped_df, "Loaded the payloads")


def _parse_landed_lines(landed_df: DataFrame) -> DataFrame:
    """Parse each landed line's `payload`. Invalid lines get a rejection `reason` and their raw text in `body`."""
    parsed_df = with_computed_columns(
        landed_df.withColumnRenamed("payload", "text"),
        payload=json_text.json_node(F.col("text")),
    )
    is_invalid = (
        F.isnotnull("body")
        | F.isnull("payload")
        | ~json_text.is_object(F.col("payload"))
    )
    rejection_columns = [
        F.when(is_invalid, NOT_JSON).alias("reason"),
        F.when(is_invalid, F.nvl("body", "text")).alias("body"),
    ]
    return parsed_df.select("message_id", "payload", *rejection_columns)


def program_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load all events, then return the typed staging table."""
    store = Store.scratch(spark)
    with logged_job(store, "PROGRAM_LANDING") as job:
        land_events(job, program_events(spark, data_dir))
    load_program_staging(store)
    return store.read(PROGRAM_STAGING).drop(*AUDIT_TIMESTAMP_COLUMNS)


def program_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report program IDs that would be duplicated in staging, with counts of distinct bodies and secondary keys."""
    keys = [key for key in TEXT_KEYS if key.lower() in (PROGRAM_ID, FACILITY, CUSTOMER)]
    events_df = with_computed_columns(
        parse_events(program_events(spark, data_dir)),
        nodes=json_text.object_to_map(F.col("payload")),
    )
    keyed_df = events_df.withColumns(
        {key.lower(): json_text.as_text(F.col("nodes")[key]) for key in keys}
    )
    # Identical bodies have identical secondary keys, so one grouping supports both distinct counts.
    # Group by a hash to avoid shuffling the full bodies.
    grouped_by_body = keyed_df.filter(F.col(PROGRAM_ID).isNotNull()).groupBy(
        PROGRAM_ID, FACILITY, CUSTOMER, F.sha2("body", 256)
    )
    body_stats_df = grouped_by_body.agg(
        F.count("*").alias("rows"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    program_stats_df = body_stats_df.groupBy(PROGRAM_ID).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("distinct_bodies"),
        F.count_distinct(F.struct(FACILITY, CUSTOMER)).alias("secondary_keys"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )
    return program_stats_df.filter(F.col("row_count") > 1)


def program_daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily staging record counts, marking days without valid records as `no_files`."""
    received_date = F.col("received_at").cast("date")
    is_valid = F.col("reason").isNull()
    daily_counts_df = (
        parse_events(program_events(spark, data_dir))
        .groupBy(received_date.alias("load_day"))
        .agg(
            F.count_if(is_valid).alias("records_loaded"),
            F.count_if(~is_valid).alias("invalid_bodies"),
            F.count_distinct(F.when(is_valid, landing_facility())).alias("facilities"),
        )
    )
    date_spine_df = build_date_spine(
        Inputs(spark, data_dir).table("program_events"), received_date, "load_day"
    )
    # An unpartitioned window is safe here because the report has only one row per calendar day.
    running_total = F.sum("records_loaded").over(Window.orderBy("load_day"))
    outcome = F.when(F.col("records_loaded") == 0, "no_files").otherwise("loaded")
    report_df = date_spine_df.join(daily_counts_df, "load_day", "left").fillna(0)
    return report_df.withColumns({"records_to_date": running_total, "outcome": outcome})
