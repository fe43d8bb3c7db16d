"""Flatten JSON events with an unknown schema into a wide table whose columns are inferred from the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions import json_text
from rimelake.operators.nesting import flatten_objects
from rimelake.plans.job_log import logged_job
from rimelake.plans.programs.events import parse_events, program_events
from rimelake.plans.progress import filter_new_rows
from rimelake.sources.store import WRITE_ID, Snapshot, Store, Table

MAX_TEXT_LENGTH = 256

LOADED, SKIPPED = "loaded", "skipped"
PROCESSED_MESSAGES = Table("program_flat_bodies", "message_id bigint, outcome string")
_NAME = "program_flat"
_COLUMNS_MARK = "columns/program_flat"


def get_flat_table(snapshot: Snapshot) -> Table:
    """Return the wide table definition with its current schema. Columns missing from older files read as null."""
    inferred_ddl = "".join(
        f", {_quote_identifier(column)} string"
        for column in snapshot.mark(_COLUMNS_MARK, {}).values()
    )
    return Table(
        _NAME,
        f"message_id bigint{inferred_ddl}",
        options={"maxRecordsPerFile": "10000"},
    )


def load_flat_events(
    store: Store, events: DataFrame, run_id: str | None = None
) -> None:
    """Append a flattened row for each unprocessed message whose body is a non-empty JSON object."""
    with logged_job(store, "PROGRAM_FLAT_LOAD", run_id) as job:
        transaction = job.transaction
        parsed = parse_events(
            filter_new_rows(transaction, PROCESSED_MESSAGES, events, "message_id")
        )
        outcome = F.when(
            F.col("document") != json_text.EMPTY_OBJECT_NODE, LOADED
        ).otherwise(SKIPPED)
        flattened = flatten_objects(
            parsed.select("message_id", outcome.alias("outcome"), "document"),
            "document",
        )
        job.record_outcomes(PROCESSED_MESSAGES, flattened, "outcome", [LOADED, SKIPPED])
        rows_to_load = flattened.filter(F.col("outcome") == LOADED)

        key_rows = (
            rows_to_load.select(F.explode(F.map_keys("document"))).distinct().collect()
        )
        column_mapping = _extend_column_mapping(
            transaction.mark(_COLUMNS_MARK, {}), [key for (key,) in key_rows]
        )
        transaction.set_mark(_COLUMNS_MARK, column_mapping)
        transaction.append(
            get_flat_table(transaction), _to_wide_rows(rows_to_load, column_mapping)
        )


def _extend_column_mapping(
    column_mapping: Mapping[str, str], keys: Iterable[str]
) -> dict[str, str]:
    """Map each new key to a column of the same name, prefixing underscores to resolve case-insensitive collisions."""
    column_mapping = dict(column_mapping)
    used_names = {
        column.upper()
        for column in ("", "message_id", WRITE_ID, *column_mapping.values())
    }
    for key in sorted(set(keys) - set(column_mapping)):
        column = key
        while column.upper() in used_names:
            column = f"_{column}"
        column_mapping[key] = column
        used_names.add(column.upper())
    return column_mapping


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _to_wide_rows(flattened: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    text_map = F.transform_values(
        "document",
        lambda _, node: F.substring(json_text.as_text(node), 1, MAX_TEXT_LENGTH),
    )
    value_columns = (
        F.col("texts")[key].alias(column) for key, column in column_mapping.items()
    )
    return flattened.withColumn("texts", text_map).select("message_id", *value_columns)


def unpivot_flat_table(store: Store) -> DataFrame:
    """Unpivot the wide table to one row per message and non-null column."""
    snapshot = store.snapshot()
    column_mapping = snapshot.mark(_COLUMNS_MARK, {})
    row_map = F.map_from_arrays(
        F.array(*map(F.lit, column_mapping)),
        F.array(*map(_quote_identifier, column_mapping.values())),
    )
    entries = F.explode(row_map.cast("map<string,string>")).alias(
        "column_name", "value"
    )
    return (
        snapshot.read(get_flat_table(snapshot))
        .select("message_id", entries)
        .filter(F.col("value").isNotNull())
    )


def program_json_flatten_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event bodies into the wide table and return it unpivoted."""
    store = Store.scratch(spark)
    load_flat_events(store, program_events(spark, data_dir))
    return unpivot_flat_table(store)
