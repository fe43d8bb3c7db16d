"""Parse and validate program events, and quarantine those that cannot be upserted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions import json_text
from rimelake.operators.frames import with_computed_columns
from rimelake.plans.job_log import Job, logged_job
from rimelake.plans.progress import filter_new_rows
from rimelake.session import cached
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

# Program payload keys in their canonical spelling. Column names are the lowercased keys.
TEXT_KEYS = [
    "Agreement_Program_ID__c",
    "Facility_ID__c",
    "WMS_Number__c",
    "SFDC_Customer_Number__c",
    "SFDC_Billing_Site_ID__c",
    "Program_Status__c",
    "Temperature_Type__c",
    "CurrencyIsoCode__c",
    "Commitment__c",
    "Annual_Committed_Amount__c",
    "Annual_Committed_Revenue__c",
    "Initial_WRA_ID__c",
    "Committed_Unit_of_Measure__c",
    "Commitment_Type__c",
    "Commitment_Calendar_Type__c",
    "Shared_Commitment_ID__c",
    "Site_Center__c",
    "Customer_Blanket_PO__c",
    "Distribution_Channel__c",
    "Oracle_Business_Unit__c",
    "Payment_Terms__c",
    "Weight_Billing_Type__c",
    "CreatedById",
    "CreatedDate",
]
NESTED_JSON_KEYS = ["Item_Family_Payload__c", "Rates_Payload__c"]
REMIT_KEYS = [
    "Remit_City__c",
    "Remit_Country__c",
    "Remit_Postal_Code__c",
    "Remit_State__c",
    "Remit_Street__c",
]
BOOLEAN_KEYS = [
    "Layer_Pick__c",
    "Inbound_Time_Based_Charge__c",
    "Partial_Billing_Integration__c",
    "Retail_Billing__c",
    "Supplier_Billing__c",
]

PROGRAM_ID = "agreement_program_id__c"
FACILITY = "facility_id__c"
CUSTOMER = "wms_number__c"
RATES = "rates_payload__c"
ITEM_FAMILIES = "item_family_payload__c"

# Sort key that determines the order in which messages are applied.
ARRIVAL_ORDER = ["received_at", "message_id"]

ACCEPTED, REJECTED = "accepted", "rejected"
NOT_JSON = "not_json"
NO_PAYLOAD = "no_payload"
BAD_INNER_JSON = "bad_inner_json"
MISSING_KEY = "missing_key"

QUARANTINE = Table(
    "program_quarantine",
    "message_id bigint, received_at timestamp_ntz, reason string, field string, body string, rejected_by string",
)
CHECKED_MESSAGES = Table(
    "program_checked_messages", "message_id bigint, outcome string"
)


def column_names(*key_lists: list[str]) -> list[str]:
    return [key.lower() for keys in key_lists for key in keys]


def program_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("program_events", spread_by="message_id")


def parse_events(events: DataFrame) -> DataFrame:
    """Parse each body into the JSON node columns `document` and `payload`, which are null for non-objects.

    Sets `reason` to not_json if the body is not a JSON object.
    """
    document = json_text.json_node(
        F.when(F.col("body").rlike(r"^\s*\{"), F.col("body"))
    )
    parsed = with_computed_columns(events, document=document)
    parsed = with_computed_columns(
        parsed, payload=json_text.get_child(F.col("document"), "detail", "payload")
    )
    payload = F.when(json_text.is_object(F.col("payload")), F.col("payload"))
    return parsed.withColumns(
        {"payload": payload, "reason": F.when(F.col("document").isNull(), NOT_JSON)}
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Validate messages for upsert, adding the first failure `reason` and the offending `field`.

    The `fields` column maps lowercased payload keys to JSON nodes, with nested JSON strings decoded.
    """

    def decode_nested_json(key: Column, node: Column) -> Column:
        skip_decode = ~key.isin(RATES, ITEM_FAMILIES) | node.isin(
            json_text.NULL_NODE, json_text.EMPTY_STRING_NODE
        )
        return F.when(skip_decode, node).when(
            json_text.is_string(node), json_text.json_node(json_text.as_text(node))
        )

    raw_fields = json_text.object_to_map(F.col("payload"), lower_case=True)
    parsed = with_computed_columns(
        parse_events(events), fields=F.transform_values(raw_fields, decode_nested_json)
    )

    fields = F.col("fields")
    malformed_field = F.coalesce(
        *(
            F.when(F.map_contains_key(fields, key) & fields[key].isNull(), key)
            for key in (RATES, ITEM_FAMILIES)
        )
    )
    missing_field = F.coalesce(
        *(
            F.when(~F.map_contains_key(fields, key), key)
            for key in (FACILITY, CUSTOMER, PROGRAM_ID)
        ),
        F.when(fields[PROGRAM_ID] == json_text.NULL_NODE, PROGRAM_ID),
    )
    reason = F.coalesce(
        F.col("reason"),
        F.when(fields.isNull(), NO_PAYLOAD),
        F.when(malformed_field.isNotNull(), BAD_INNER_JSON),
        F.when(missing_field.isNotNull(), MISSING_KEY),
    )
    validated = parsed.withColumns(
        {"reason": reason, "field": F.coalesce(malformed_field, missing_field)}
    )
    return drop_valid_bodies(validated.drop("document", "payload"))


def drop_valid_bodies(messages: DataFrame) -> DataFrame:
    """Set `body` to null for valid messages to halve the cached data; only quarantined messages need it."""
    return messages.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )


def filter_valid_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation, with their program id and `fields`."""
    program_id = json_text.as_text(F.col("fields")[PROGRAM_ID]).alias(PROGRAM_ID)
    return validated.filter(F.col("reason").isNull()).select(
        program_id, *ARRIVAL_ORDER, "fields"
    )


def quarantine_invalid_messages(job: Job, messages: DataFrame) -> int:
    """Write messages with a failure `reason` to the quarantine table, then log and return the row count."""
    rejected = messages.filter(F.col("reason").isNotNull()).withColumn(
        "rejected_by", F.lit(job.name)
    )
    return job.insert(QUARANTINE, rejected, "Set aside bad messages")


def quarantine_events(
    store: Store, events: DataFrame, run_id: str | None = None
) -> None:
    """Validate unprocessed messages and quarantine those that fail."""
    with logged_job(store, "PROGRAM_QUARANTINE", run_id) as job:
        events = filter_new_rows(
            job.transaction, CHECKED_MESSAGES, events, "message_id"
        )
        outcome = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED)
        with cached(
            validate_events(events).drop("fields").withColumn("outcome", outcome)
        ) as validated:
            rejected_count = quarantine_invalid_messages(job, validated)
            accepted_count = job.record_outcomes(
                CHECKED_MESSAGES, validated, "outcome", [ACCEPTED]
            )[ACCEPTED]
        received_count = events.count()
        if accepted_count + rejected_count != received_count:
            raise RuntimeError(
                f"Of {received_count} messages, {accepted_count} were accepted and {rejected_count} rejected."
            )


def program_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of messages that cannot be upserted, with their failure reasons."""
    store = Store.scratch(spark)
    quarantine_events(store, program_events(spark, data_dir))
    return store.read(QUARANTINE).drop("rejected_by")
