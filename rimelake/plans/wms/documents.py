"""Build flattened header and detail tables for orders and receipts from the staged documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.xml_nodes import NODE_TYPE, get_nodes, get_text
from rimelake.plans.job_log import logged_job
from rimelake.plans.progress import IncrementalCursor
from rimelake.plans.wms.conversion import convert_and_read_records
from rimelake.plans.wms.flatten import (
    explode_children,
    explode_entries,
    first_position,
    with_fields,
)
from rimelake.plans.wms.interfaces import FILL_VALUE_JSON, INTERFACES
from rimelake.plans.wms.staging import build_staged_store, staging_table
from rimelake.sources.schemas import QUANTITY, SITE_KEY, columns_ddl
from rimelake.sources.store import Store, Table

DOCUMENT = "DOCUMENT"
LINES, LINE_STOCK = INTERFACES[DOCUMENT].inner_lists

HEADER_FIELDS = [
    "document_type",
    "internal_id",
    "customer_id",
    "status",
    "create_date",
    "actual_rcpt_ship_date",
]
DETAIL_POSITIONS = ["path", "doc_pos", "line_pos", "inventory_pos"]

DOCUMENT_HEADERS = Table(
    "document_headers",
    f"""path string, doc_pos int, {columns_ddl([*SITE_KEY, "document_type"], "string")}, internal_id bigint,
    customer_id string, status string, create_date timestamp_ntz, actual_rcpt_ship_date timestamp_ntz,
    note_count bigint, line_count bigint, pallet_count bigint""",
)

DOCUMENT_DETAILS = Table(
    "document_details",
    f"""path string, doc_pos int, line_pos int, inventory_pos int, {columns_ddl([*SITE_KEY, "document_type"], "string")},
    hdr_internal_id bigint, line_number bigint, item_id string, cut_units {QUANTITY},
    whse_lot_number string, lpn string, units {QUANTITY}""",
)


def header_rows(records: DataFrame) -> DataFrame:
    """Return one row per document. If a document spans chunks, its line count is its highest line position."""
    document = F.col("node")
    all_notes = get_nodes(document, "document_notes.document_note")
    notes = F.filter(all_notes, lambda note: get_text(note, "note_text").isNotNull())
    has_no_lines = (
        F.to_json(F.try_variant_get(document, f"$.{LINES}[0]", NODE_TYPE))
        == FILL_VALUE_JSON
    )
    last_line_pos = (
        first_position(level=1) - 1 + _array_size_or_zero(get_nodes(document, LINES))
    )
    documents = with_fields(
        explode_entries(records, DOCUMENT, "doc_pos"), *HEADER_FIELDS
    ).groupBy(
        "path",
        "doc_pos",
        *SITE_KEY,
        *HEADER_FIELDS,
        _array_size_or_zero(notes).alias("note_count"),
        _array_size_or_zero(get_nodes(document, "pallet")).alias("pallet_count"),
    )
    return documents.agg(
        F.max(F.when(has_no_lines, 0).otherwise(last_line_pos)).alias("line_count")
    )


def detail_rows(records: DataFrame) -> DataFrame:
    """Return one row per stock entry, with the fields of its line and document.

    A document or line with no children produces one placeholder row in which `is_entry` is false.
    """
    documents = with_fields(
        explode_entries(records, DOCUMENT, "doc_pos"), *HEADER_FIELDS
    )
    lines = with_fields(
        explode_children(documents, LINES, "line_pos", level=1),
        "line_number",
        "item_id",
        "cut_units",
    )
    first_entry = F.to_json(F.get(get_nodes(F.col("node"), LINE_STOCK), 0))
    has_entries = get_nodes(
        F.col("node"), LINE_STOCK
    ).isNotNull() & ~first_entry.eqNullSafe(FILL_VALUE_JSON)
    lines = lines.withColumn("is_entry", has_entries)
    stock = with_fields(
        explode_children(lines, LINE_STOCK, "inventory_pos", level=2),
        "whse_lot_number",
        "lpn",
        "units",
    )
    return stock.withColumnRenamed("internal_id", "hdr_internal_id")


def _array_size_or_zero(nodes: Column) -> Column:
    return F.zeroifnull(F.array_size(nodes))


def refresh_headers(
    store: Store, run_id: str | None = None, only_new: bool = False
) -> None:
    """Rebuild the header table from the staged documents, or append incrementally if `only_new` is set."""
    _refresh_table(store, DOCUMENT_HEADERS, header_rows, run_id, only_new)


def refresh_details(
    store: Store, run_id: str | None = None, only_new: bool = False
) -> None:
    """Rebuild the detail table from the staged documents, or append incrementally if `only_new` is set."""
    _refresh_table(store, DOCUMENT_DETAILS, detail_rows, run_id, only_new)


def is_refreshing(store: Store, table: Table) -> bool:
    """Return whether a refresh has started but not completed. Readers see the previous rows until it commits."""
    return store.snapshot().mark(_refresh_flag(table), False)


def _refresh_flag(table: Table) -> str:
    return f"refreshing/{table.name}"


def _refresh_table(
    store: Store,
    table: Table,
    flatten: Callable[[DataFrame], DataFrame],
    run_id: str | None,
    only_new: bool,
) -> None:
    """Refresh `table` from the staged documents, incrementally if `only_new` is set.

    All chunks of a file are staged in one folder, so appending the new folders is equivalent to a full
    rebuild. That no longer holds once a folder is removed from the staging table, which forces a rebuild.
    """
    snapshot = store.snapshot()
    staging = staging_table(DOCUMENT)
    cursor = IncrementalCursor(snapshot, staging, table)
    if only_new and cursor.is_empty:
        return
    with store.transaction() as transaction:
        transaction.set_mark(_refresh_flag(table), True)
    with logged_job(store, table.name.upper(), run_id) as job:
        new_records, needs_rebuild = cursor.take(job.transaction)
        if only_new and not needs_rebuild:
            job.insert(table, flatten(new_records), "Added the newly staged documents")
        else:
            job.rebuild(
                table,
                flatten(snapshot.read(staging)),
                "Rebuilt the table from the staged documents",
            )
        job.transaction.set_mark(_refresh_flag(table), False)


def document_header_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert and stage all landed documents, and return the header table."""
    store = build_staged_store(spark, data_dir, DOCUMENT)
    refresh_headers(store)
    return store.read(DOCUMENT_HEADERS)


def document_detail_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert and stage all landed documents, and return the line and stock detail table."""
    store = build_staged_store(spark, data_dir, DOCUMENT)
    refresh_details(store)
    return store.read(DOCUMENT_DETAILS)


def xml_document_deep_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each detail row to the silver record that contains it, after splitting by document, line and stock entry."""
    return detail_rows(convert_and_read_records(spark, data_dir, DOCUMENT)).select(
        *DETAIL_POSITIONS,
        "hdr_internal_id",
        "lpn",
        F.col("filename_chunk").isNotNull().alias("was_split"),
        "filename_chunk",
        F.col("tree_bytes").alias("chunk_bytes"),
    )
