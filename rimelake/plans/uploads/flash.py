"""Consolidate flash reports (each site's daily inventory, inbound and outbound CSV files) into one table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import (
    DATE_OR_TIMESTAMP_PATTERN,
    date_partition_columns,
    head_office_today,
    parse_compact_date,
    parse_timestamp,
)
from rimelake.functions.numbers import parse_comma_number
from rimelake.functions.text import file_name
from rimelake.plans.job_log import Job, logged_job
from rimelake.plans.progress import (
    DAY_PARTITION_COLUMNS,
    mark_loaded,
    filter_new_rows,
    get_pending_folders,
)
from rimelake.plans.uploads.routing import FLASH_AREA, parse_flash_filename
from rimelake.session import cached
from rimelake.sources.delimited import column_indices, split_csv
from rimelake.sources.schemas import columns_ddl
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

REPORT_KINDS = ("INV", "IN", "OUT")
ENCODING = "ISO-8859-1"
READ = "read"
EMPTY = "empty"
MALFORMED = "malformed"

# Schema of the consolidated dataset, in column order.
COLUMN_TYPES = {
    "report_date": "date",
    "facility_id": "string",
    "customer_id": "string",
    "sap_customer_id": "string",
    "item_code": "string",
    "document_no": "string",
    "receipt_date": "timestamp_ntz",
    "lpn": "string",
    "pallet_type": "string",
    "current_pallets": "double",
    "current_cases": "double",
    "current_gross_weight": "double",
    "inbound_pallets": "bigint",
    "inbound_cases": "double",
    "inbound_gross_weight": "double",
    "outbound_pallets": "bigint",
    "outbound_cases": "double",
    "outbound_gross_weight": "double",
    "current_gross_weight_uom": "string",
    "uom": "string",
    "room": "string",
    "wms_address": "string",
    "temp": "string",
}
MEASURES = [
    name
    for name, data_type in COLUMN_TYPES.items()
    if data_type in ("double", "bigint")
]
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())

FLASH_JSON = Table(
    "flash_json",
    f"{_SCHEMA}, {columns_ddl(DAY_PARTITION_COLUMNS, 'string')}",
    partition_by=DAY_PARTITION_COLUMNS,
    format="json",
    options={
        "compression": "gzip",
        "maxRecordsPerFile": "100000",
        "dateFormat": "yyyy-MM-dd",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "mode": "FAILFAST",
    },
    is_loaded_by_folder=True,
)
FLASH_TABLE = Table(
    "flash", f"{_SCHEMA}, path string, load_day date", partition_by=("load_day",)
)
PROCESSED_REPORTS = Table(
    "flash_processed_reports", "path string, status string, processed_at timestamp_ntz"
)


def with_site_and_kind(df: DataFrame) -> DataFrame:
    filename_parts = parse_flash_filename(file_name(F.col("path")))
    return df.withColumns({"site": filename_parts[3], "kind": filename_parts[2]})


def filter_flash_reports(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads whose filename matches a known report type, excluding the done folder."""
    path = F.col("path")
    pending_df = uploads_df.filter(
        path.startswith(FLASH_AREA.prefix) & ~path.contains(FLASH_AREA.done_folder)
    )
    return with_site_and_kind(pending_df).filter(F.col("kind").isin(*REPORT_KINDS))


def parse_reports(reports_df: DataFrame) -> DataFrame:
    """Parse each CSV report and add a `status`. A file is malformed if any record has more fields than the header."""
    has_extra_fields = F.exists(
        "records", lambda record: F.size(record) > F.size("header")
    )
    status = (
        F.when(F.col("header").isNull(), EMPTY)
        .when(has_extra_fields, MALFORMED)
        .otherwise(READ)
    )
    return split_csv(reports_df, ENCODING).withColumn("status", status)


def extract_report_fields(parsed_df: DataFrame) -> DataFrame:
    """Explode reports into one row of string fields per record.

    An empty or malformed report yields a single row with a null `record`.
    """

    def normalize_header(name: Column) -> Column:
        is_inventory_uom = (F.col("kind") == "INV") & (name == "uoms_weight_uom")
        return F.when(is_inventory_uom, "current_gross_weight_uom").otherwise(name)

    header_indices = column_indices(
        F.transform("header", normalize_header), list(COLUMN_TYPES)
    )
    indexed_df = parsed_df.withColumns(
        {"places": header_indices, "width": F.size("header")}
    )
    record = F.explode_outer(F.when(F.col("status") == READ, F.col("records"))).alias(
        "record"
    )
    field_exprs = [
        f"nullif(get(record, places[{index}]), '') AS {name}"
        for index, name in enumerate(COLUMN_TYPES)
    ]
    return indexed_df.select(
        "path", "kind", "status", "places", "width", record
    ).selectExpr("*", *field_exprs)


def clean_records(parsed_df: DataFrame) -> DataFrame:
    """Return typed records with their source `path`. Blank measures become 0; unparseable ones become null."""
    records_df = extract_report_fields(parsed_df).filter(F.col("record").isNotNull())
    parsed_measures = F.transform(
        F.array(*MEASURES), lambda text: parse_comma_number(F.nvl(text, F.lit("0")))
    )
    typed_columns = {
        "report_date": parse_compact_date(F.col("report_date")),
        "receipt_date": parse_timestamp(
            F.col("receipt_date"), DATE_OR_TIMESTAMP_PATTERN
        ),
        **{
            name: F.col("numbers")[index].try_cast(COLUMN_TYPES[name])
            for index, name in enumerate(MEASURES)
        },
    }
    return (
        records_df.withColumn("numbers", parsed_measures)
        .withColumns(typed_columns)
        .select(*COLUMN_TYPES, "path")
    )


@contextmanager
def new_records(job: Job, uploads_df: DataFrame) -> Iterator[DataFrame]:
    """Yield cleaned records from unprocessed reports, marking those reports as processed in `job`."""
    reports_df = filter_new_rows(
        job.transaction, PROCESSED_REPORTS, filter_flash_reports(uploads_df), "path"
    )
    with cached(
        parse_reports(reports_df).withColumn("processed_at", job.stamp)
    ) as parsed_df:
        job.record_outcomes(
            PROCESSED_REPORTS, parsed_df, "status", [READ, EMPTY, MALFORMED]
        )
        yield clean_records(parsed_df)


def consolidate_reports(
    store: Store, uploads_df: DataFrame, run_date: date, run_id: str | None = None
) -> None:
    """Write the records of all new reports to the `run_date` partition as gzipped JSON Lines."""
    with logged_job(store, "FLASH_CONSOLIDATION", run_id) as job, new_records(
        job, uploads_df
    ) as records_df:
        job.transaction.append(
            FLASH_JSON,
            records_df.withColumns(date_partition_columns(F.lit(run_date))),
            rebalance=False,
        )


def load_flash_table(store: Store, load_date: date, run_id: str | None = None) -> None:
    """Append the pending JSON files for `load_date` to the flash table. A corrupt file fails the whole load."""
    with logged_job(store, "FLASH_LOAD", run_id) as job:
        transaction = job.transaction
        folders = get_pending_folders(transaction, FLASH_JSON, FLASH_TABLE, [load_date])
        if not folders:
            job.log("No files found")
            return
        lineage_columns = {"path": F.input_file_name(), "load_day": F.lit(load_date)}
        records_df = transaction.read(FLASH_JSON, folders).withColumns(lineage_columns)
        job.insert(FLASH_TABLE, records_df, "Loaded the records", rebalance=False)
        mark_loaded(transaction, FLASH_TABLE, folders)


def _build_consolidated_store(
    spark: SparkSession, data_dir: str, run_date: date
) -> Store:
    store = Store.scratch(spark)
    consolidate_reports(
        store, Inputs(spark, data_dir).table("upload_files", spread_by="path"), run_date
    )
    return store


def flash_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all sites' inventory, inbound and outbound reports to JSON and read back the typed dataset."""
    return (
        _build_consolidated_store(spark, data_dir, head_office_today())
        .read(FLASH_JSON)
        .select(*COLUMN_TYPES)
    )


def flash_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate and load the reports, then aggregate the flash table by date, facility and customer."""
    today = head_office_today()
    store = _build_consolidated_store(spark, data_dir, today)
    load_flash_table(store, today)
    return (
        store.read(FLASH_TABLE)
        .groupBy("report_date", "facility_id", "customer_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("lpn").alias("lpns"),
            F.count_distinct("document_no").alias("document_count"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES),
        )
    )


def flash_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and data quality counts for each flash report."""
    fields_df = extract_report_fields(
        parse_reports(
            filter_flash_reports(
                Inputs(spark, data_dir).table("upload_files", spread_by="path")
            )
        )
    )
    is_record = F.col("record").isNotNull()
    invalid_measures = F.filter(
        F.array(*MEASURES),
        lambda text: text.isNotNull() & parse_comma_number(text).isNull(),
    )
    counts = {
        "records": F.count_if(is_record),
        "short_records": F.count_if(F.array_size("record") < F.col("width")),
        "bad_report_dates": F.count_if(
            is_record & parse_compact_date(F.col("report_date")).isNull()
        ),
        "bad_numbers": F.sum(F.size(invalid_measures)),
    }
    readable_file_counts = [
        F.when(F.col("status") == READ, count).alias(name)
        for name, count in counts.items()
    ]
    return fields_df.groupBy("path", "kind", "status").agg(*readable_file_counts)
