"""Write program events to files: landed payloads and messages forwarded to downstream systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.functions import json_text
from rimelake.functions.dates import date_partition_columns, format_compact_timestamp
from rimelake.functions.text import safe_directory_name
from rimelake.plans.job_log import Job
from rimelake.plans.programs.events import (
    parse_events,
    quarantine_invalid_messages,
    drop_valid_bodies,
)
from rimelake.plans.progress import DAY_PARTITION_COLUMNS
from rimelake.session import cached
from rimelake.sources.schemas import columns_ddl
from rimelake.sources.store import Table

# Default values for fields that are missing from an event.
UNKNOWN_FACILITY = "unknown_FacilityID"
UNKNOWN_EVENT = "unknown_event_id"
NOT_AVAILABLE = "N/A"

# The payload is written as a nested JSON object, with numbers preserved exactly as received.
LANDED_PAYLOADS = Table(
    "program_landing",
    f"""message_id bigint, event_id string, facility_id string, landing_day date, landing_key string,
    payload string, {columns_ddl([*DAY_PARTITION_COLUMNS, "facility"], "string")}""",
    partition_by=DAY_PARTITION_COLUMNS,
    format="json",
    is_loaded_by_folder=True,
    subfolders=("facility",),
    nested="payload",
)

# Maps each field of a forwarded message to its source key in the payload.
FORWARDED_KEYS = {
    "sfdc_customer_number": "SFDC_Customer_Number__c",
    "agreement_program_id": "Agreement_Program_ID__c",
}
FORWARDED_MESSAGES = Table(
    "program_queue",
    f"message_id bigint, {columns_ddl(FORWARDED_KEYS, 'string')}",
    format="json",
    options={"ignoreNullFields": "false"},
)


def _payload_or_empty() -> Column:
    return F.coalesce("payload", F.lit(json_text.EMPTY_OBJECT_NODE))


def landing_facility() -> Column:
    """Return the facility ID used in a parsed event's landing path."""
    return F.coalesce(
        json_text.get_text(F.col("payload"), "Facility_ID__c"), F.lit(UNKNOWN_FACILITY)
    )


def land_events(job: Job, events_df: DataFrame) -> None:
    """Write each well-formed event's payload to the landing folder for its date and facility."""
    with cached(drop_valid_bodies(parse_events(events_df))) as parsed_df:
        quarantine_invalid_messages(job, parsed_df)
        received_date = F.col("received_at").cast("date")
        valid_df = parsed_df.filter(F.col("reason").isNull()).withColumns(
            {
                "event_id": F.coalesce(
                    json_text.get_text(F.col("document"), "id"), F.lit(UNKNOWN_EVENT)
                ),
                "facility_id": landing_facility(),
                "landing_day": received_date,
                "payload": json_text.as_text(_payload_or_empty()),
                **date_partition_columns(received_date),
            }
        )
        key_parts = [
            *DAY_PARTITION_COLUMNS,
            "facility_id",
            "facility_id",
            format_compact_timestamp(F.col("received_at")),
        ]
        folder = safe_directory_name(F.col("facility_id"))
        path_columns = {
            "landing_key": F.format_string("%s/%s/%s/%s/%s_%s.json", *key_parts),
            "facility": folder,
        }
        job.transaction.append(LANDED_PAYLOADS, valid_df.withColumns(path_columns))


def forward_events(job: Job, events_df: DataFrame) -> None:
    """Write a two-field message per well-formed event. Missing keys default to N/A; explicit nulls are preserved."""
    with cached(drop_valid_bodies(parse_events(events_df))) as parsed_df:
        quarantine_invalid_messages(job, parsed_df)
        valid_df = parsed_df.filter(F.col("reason").isNull()).withColumn(
            "fields", json_text.object_to_map(_payload_or_empty())
        )
        nodes = {name: F.col("fields")[key] for name, key in FORWARDED_KEYS.items()}
        message_columns = {
            name: F.when(node.isNull(), NOT_AVAILABLE).otherwise(
                json_text.as_text(node)
            )
            for name, node in nodes.items()
        }
        job.transaction.append(
            FORWARDED_MESSAGES, valid_df.withColumns(message_columns)
        )
