"""The four consumers of the program event stream. Each keeps its own checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimelake.plans.programs.events import PROGRAM_ID
from rimelake.plans.programs.landing import (
    FORWARDED_MESSAGES,
    LANDED_PAYLOADS,
    forward_events,
    land_events,
)
from rimelake.plans.programs.upserts import (
    PROGRAM_DOCUMENTS,
    PROGRAM_ROWS,
    explode_document_fields,
    patch_programs,
    replace_programs,
)
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs
from rimelake.streaming.runner import run_stream

CONSUMERS = {
    "landing": land_events,
    "queue": forward_events,
    "replace": replace_programs,
    "patch": patch_programs,
}


def stream_program_events(
    store: Store, events_df: DataFrame, consumer: str, poll_seconds: int | None = None
) -> StreamingQuery:
    return run_stream(
        store, f"program_{consumer}", events_df, CONSUMERS[consumer], poll_seconds
    )


def describe_documents(store: Store) -> DataFrame:
    """Return one row per patched document field, with its scalar value or list length and the message that set it."""
    kind = F.col("setting.kind")
    text = F.col("setting.text")
    return explode_document_fields(PROGRAM_DOCUMENTS.read(store.snapshot())).select(
        PROGRAM_ID,
        "field",
        F.when(~kind.isin("list", "object"), text).alias("value"),
        F.when(kind == "list", F.json_array_length(text)).alias("list_length"),
        "setting.message_id",
    )


def _run_consumer(spark: SparkSession, data_dir: str, consumer: str) -> Store:
    store = Store.scratch(spark)
    stream_program_events(
        store,
        Inputs(spark, data_dir).stream("program_events", spread_by="message_id"),
        consumer,
    )
    return store


def program_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing location and field count of each event's payload."""
    landed_df = _run_consumer(spark, data_dir, "landing").read(LANDED_PAYLOADS)
    field_count = F.size(F.array_distinct(F.json_object_keys("payload"))).alias(
        "payload_fields"
    )
    return landed_df.select(
        "message_id",
        "event_id",
        "facility_id",
        "landing_day",
        "landing_key",
        field_count,
    )


def program_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-field message forwarded for each event."""
    return _run_consumer(spark, data_dir, "queue").read(FORWARDED_MESSAGES)


def program_replace_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each program, applying every event as a full-row upsert."""
    programs_df = PROGRAM_ROWS.read(
        _run_consumer(spark, data_dir, "replace").snapshot()
    )
    return programs_df.drop("last_received_at", "au_created_date", "au_updated_date")


def program_patch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current document for each program, updating only the fields present in each event."""
    return describe_documents(_run_consumer(spark, data_dir, "patch"))
