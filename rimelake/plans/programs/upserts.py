"""Upsert the current state of each program, as a fully replaced row and as a partially updated document.

Values are stored with the arrival order of their source message, and merges are last-write-wins.
The result is therefore independent of processing order and batching, and skewed programs with
many messages are partially aggregated within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.functions import json_text
from rimelake.functions.arrays import let
from rimelake.operators.merge import KeyedTable
from rimelake.plans.job_log import MERGE, Job
from rimelake.plans.programs.events import (
    ARRIVAL_ORDER,
    BOOLEAN_KEYS,
    NESTED_JSON_KEYS,
    PROGRAM_ID,
    RATES,
    REMIT_KEYS,
    TEXT_KEYS,
    filter_valid_messages,
    validate_events,
    column_names,
    quarantine_invalid_messages,
)
from rimelake.session import cached
from rimelake.sources.schemas import columns_ddl
from rimelake.sources.store import Table

_PROGRAMS_TABLE = Table(
    "programs",
    f"""{columns_ddl(column_names(TEXT_KEYS, NESTED_JSON_KEYS, REMIT_KEYS), "string")},
    {columns_ddl(column_names(BOOLEAN_KEYS), "boolean")}, rate_count int, last_message_id bigint,
    first_received_at timestamp_ntz, last_received_at timestamp_ntz,
    au_created_date timestamp_ntz, au_updated_date timestamp_ntz""",
)

# `kind` is the field's JSON type. For arrays and objects, `text` holds serialized JSON.
_DOCUMENTS_TABLE = Table(
    "program_documents",
    f"""{PROGRAM_ID} string,
    fields map<string, struct<received_at: timestamp_ntz, message_id: bigint, kind: string, text: string>>""",
)


def get_latest_program_rows(messages_df: DataFrame) -> DataFrame:
    """Return one row per program, with all field values taken from its latest valid message."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    latest_df = messages_df.groupBy(PROGRAM_ID).agg(
        F.max_by("fields", arrival_order).alias("fields"),
        F.max(arrival_order)["message_id"].alias("last_message_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    fields = F.col("fields")
    derived_columns = {
        "texts": F.transform_values(fields, lambda _, node: json_text.as_text(node)),
        "rate_count": F.zeroifnull(F.array_size(json_text.items(fields[RATES]))),
        **{
            name: _normalize_nested_json(fields[name])
            for name in column_names(NESTED_JSON_KEYS)
        },
        **{
            name: json_text.as_boolean(fields[name])
            for name in column_names(BOOLEAN_KEYS)
        },
    }
    text_exprs = [
        f"texts['{name}'] AS {name}"
        for name in column_names(TEXT_KEYS, REMIT_KEYS)
        if name != PROGRAM_ID
    ]
    return (
        latest_df.withColumns(derived_columns)
        .selectExpr("*", *text_exprs)
        .drop("fields", "texts")
    )


def _normalize_nested_json(node: Column) -> Column:
    has_value = node != json_text.NULL_NODE
    return F.when(
        has_value, let(json_text.with_lower_case_keys(node), json_text.as_json)
    ).otherwise("[]")


def _merge_rows(rows: DataFrame) -> DataFrame:
    timestamp_aggs = {
        "first_received_at": F.min,
        "au_created_date": F.min,
        "au_updated_date": F.max,
    }
    overwrite_columns = [
        name
        for name in rows.columns
        if name != PROGRAM_ID and name not in timestamp_aggs
    ]
    merged_df = rows.groupBy(PROGRAM_ID).agg(
        F.max_by(
            F.struct(*overwrite_columns),
            F.struct("last_received_at", "last_message_id"),
        ).alias("latest"),
        *(agg_func(name).alias(name) for name, agg_func in timestamp_aggs.items()),
    )
    return merged_df.select(PROGRAM_ID, "latest.*", *timestamp_aggs)


def get_latest_fields(messages_df: DataFrame, only: Sequence[str] = ()) -> DataFrame:
    """Return the latest `node` and its arrival order per program and `field`. Use `only` to limit the fields."""
    fields_df = messages_df.select(
        PROGRAM_ID, *ARRIVAL_ORDER, F.explode("fields").alias("field", "node")
    )
    filtered_df = fields_df.filter(F.col("field").isin(*only)) if only else fields_df
    latest_df = filtered_df.groupBy(PROGRAM_ID, "field").agg(
        F.max(F.struct(*ARRIVAL_ORDER, "node")).alias("latest")
    )
    return latest_df.select(PROGRAM_ID, "field", "latest.*")


def _get_field_updates(messages_df: DataFrame) -> DataFrame:
    node = F.col("node")
    text = let(json_text.with_lower_case_keys(node), json_text.as_text)
    versioned_value = F.struct(
        *ARRIVAL_ORDER, json_text.get_node_type(node).alias("kind"), text.alias("text")
    )
    return get_latest_fields(messages_df).select(
        PROGRAM_ID, "field", versioned_value.alias("setting")
    )


def explode_document_fields(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per program and `field`, with the versioned value in `setting`."""
    return documents.select(PROGRAM_ID, F.explode("fields").alias("field", "setting"))


def _build_documents(fields_df: DataFrame) -> DataFrame:
    document = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("field", "setting")))
    )
    return fields_df.groupBy(PROGRAM_ID).agg(document.alias("fields"))


def _merge_documents(documents: DataFrame) -> DataFrame:
    fields_df = explode_document_fields(documents.repartition(PROGRAM_ID))
    return _build_documents(
        fields_df.groupBy(PROGRAM_ID, "field").agg(F.max("setting").alias("setting"))
    )


PROGRAM_ROWS = KeyedTable(_PROGRAMS_TABLE, _merge_rows)
PROGRAM_DOCUMENTS = KeyedTable(_DOCUMENTS_TABLE, _merge_documents)


def replace_programs(job: Job, events_df: DataFrame) -> None:
    """Upsert events into the programs table. Fields missing from a program's latest message become null."""
    audit_columns = dict.fromkeys(["au_created_date", "au_updated_date"], job.stamp)
    _upsert(
        job,
        events_df,
        PROGRAM_ROWS,
        lambda messages_df: get_latest_program_rows(messages_df).withColumns(
            audit_columns
        ),
    )


def patch_programs(job: Job, events_df: DataFrame) -> None:
    """Upsert events into the documents table. A missing field keeps its value; an explicit null overwrites it."""
    _upsert(
        job,
        events_df,
        PROGRAM_DOCUMENTS,
        lambda messages_df: _build_documents(_get_field_updates(messages_df)),
    )


def _upsert(
    job: Job,
    events_df: DataFrame,
    target: KeyedTable,
    reduce_messages: Callable[[DataFrame], DataFrame],
) -> None:
    with cached(validate_events(events_df)) as validated_df:
        quarantine_invalid_messages(job, validated_df)
        program_count = target.upsert(
            job.transaction, reduce_messages(filter_valid_messages(validated_df))
        )
    job.log("Merged the latest values", MERGE, target.table, program_count)
