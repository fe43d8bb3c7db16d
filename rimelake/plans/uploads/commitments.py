"""Ingest commitment workbooks, which list each customer's contractually committed space by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import from_spreadsheet_serial, parse_us_date
from rimelake.operators.frames import union_all
from rimelake.operators.ranking import add_row_numbers
from rimelake.plans.job_log import Job, logged_job
from rimelake.plans.progress import filter_new_rows
from rimelake.plans.uploads.routing import (
    COMMITMENTS_AREA,
    RAW_FOLDER,
    ROUTED,
    plan_routes,
    route_new_uploads,
)
from rimelake.session import cached
from rimelake.sources.delimited import LOSSLESS_CSV_OPTIONS, column_indices
from rimelake.sources.schemas import columns_ddl
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs
from rimelake.sources.workbook import read_sheets

HEADER_ROW = 5
MAX_TEXT_LENGTH = 256
LOADED, UNREADABLE = "loaded", "unreadable"
MISSING_VALUE_PLACEHOLDER = "-"

# For each of these years, a sheet has twelve monthly columns followed by a yearly average.
YEARS = (2022, 2023)
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
MONTHS = {
    f"{name}_{year}": date(year, month, 1)
    for year in YEARS
    for month, name in enumerate(MONTH_NAMES, 1)
}

# Sheet schema in column order, keyed by normalized header name.
COLUMN_TYPES = {
    "reference_tab_name": "string",
    "bob_naming_convention_reference": "string",
    "contract": "string",
    "customer": "string",
    "hierarchy": "string",
    "parenth1": "string",
    "site": "string",
    "commitment_type": "string",
    "contract_start": "timestamp_ntz",
    "contract_end": "timestamp_ntz",
    "summary_year": "string",
    "col_1": "double",
    **{
        f"{name}_{year}": "double"
        for year in YEARS
        for name in (*MONTH_NAMES, "average")
    },
}
CONTRACT_DATES = ["contract_start", "contract_end"]
EXPORT_COLUMNS = [
    "customer",
    "hierarchy",
    "parenth1",
    "site",
    "commitment_type",
    *CONTRACT_DATES,
    "summary_year",
]

COMMITMENTS = Table(
    "commitments",
    f"""path string, sheet_row int, {", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())},
    au_created_date timestamp_ntz, au_updated_date timestamp_ntz""",
)
PROCESSED_WORKBOOKS = Table(
    "commitment_workbooks",
    "path string, modified_at timestamp_ntz, status string, reason string, taken_at timestamp_ntz",
)
CLEAN_EXPORT = Table(
    "commitments_export",
    f"path string, sheet_row int, {columns_ddl(EXPORT_COLUMNS, 'string')}, complete boolean",
    format="csv",
    options=LOSSLESS_CSV_OPTIONS,
)


def get_pending_workbooks(uploads_df: DataFrame) -> DataFrame:
    """Return the workbooks that pass routing or are already in the raw folder."""
    is_raw = F.col("path").startswith(COMMITMENTS_AREA.prefix + RAW_FOLDER)
    routes_df = plan_routes(uploads_df, COMMITMENTS_AREA)
    return routes_df.filter(is_raw | (F.col("outcome") == ROUTED)).select(
        *uploads_df.columns
    )


def parse_sheet_rows(sheets_df: DataFrame) -> DataFrame:
    """Parse each non-empty sheet row into typed columns, without truncating strings."""

    def normalize_header(header: Column) -> Column:
        return F.when(header == "1", "col_1").otherwise(
            F.translate(F.lower(header), " -", "__")
        )

    indexed_df = sheets_df.withColumn(
        "places",
        column_indices(F.transform("header", normalize_header), list(COLUMN_TYPES)),
    )
    non_empty_df = indexed_df.select("path", "places", F.inline("rows")).filter(
        F.exists("texts", F.isnotnull)
    )
    cell_exprs = []
    for index, (name, data_type) in enumerate(COLUMN_TYPES.items()):
        cell_exprs.append(
            f"get({'numbers' if data_type == 'double' else 'texts'}, places[{index}]) AS {name}"
        )
        if name in CONTRACT_DATES:
            cell_exprs.append(f"get(numbers, places[{index}]) AS {name}_days")
    cells_df = non_empty_df.selectExpr("path", "sheet_row", *cell_exprs)
    date_columns = {
        name: F.coalesce(
            from_spreadsheet_serial(F.col(f"{name}_days")),
            parse_us_date(F.col(name)).cast("timestamp_ntz"),
        )
        for name in CONTRACT_DATES
    }
    return cells_df.withColumns(date_columns).select("path", "sheet_row", *COLUMN_TYPES)


def to_commitment_rows(sheets_df: DataFrame) -> DataFrame:
    """Apply `parse_sheet_rows` and truncate strings to the commitments table's maximum length."""
    string_columns = [
        name for name, data_type in COLUMN_TYPES.items() if data_type == "string"
    ]
    return parse_sheet_rows(sheets_df).withColumns(
        {name: F.substring(name, 1, MAX_TEXT_LENGTH) for name in string_columns}
    )


def load_workbooks(
    store: Store,
    uploads_df: DataFrame,
    newest_only: bool = False,
    run_id: str | None = None,
) -> None:
    """Route new uploads, then load all unprocessed workbooks, or only the newest if `newest_only` is set.

    An unreadable workbook is recorded as processed with a failure reason, so it does not block the others.
    """
    with logged_job(store, "COMMITMENTS_LOAD", run_id) as job:
        route_new_uploads(job, uploads_df, COMMITMENTS_AREA)
        pending_df = filter_new_rows(
            job.transaction,
            PROCESSED_WORKBOOKS,
            get_pending_workbooks(uploads_df),
            "path",
        )
        latest_path = pending_df.select(
            F.max(F.struct("modified_at", "path"))["path"]
        ).first()[0]
        if latest_path is None:
            job.log("No workbook is pending")
        else:
            _ingest_workbooks(
                job,
                (
                    pending_df.filter(F.col("path") == latest_path)
                    if newest_only
                    else pending_df
                ),
            )


def _ingest_workbooks(job: Job, workbooks_df: DataFrame) -> None:
    status = F.when(F.col("reason").isNull(), LOADED).otherwise(UNREADABLE)
    audit_columns = dict.fromkeys(["au_created_date", "au_updated_date"], job.stamp)
    with cached(
        read_sheets(workbooks_df, HEADER_ROW).withColumns(
            {"status": status, "taken_at": job.stamp}
        )
    ) as sheets_df:
        job.record_outcomes(
            PROCESSED_WORKBOOKS, sheets_df, "status", [LOADED, UNREADABLE]
        )
        job.insert(
            COMMITMENTS,
            to_commitment_rows(sheets_df).withColumns(audit_columns),
            "Loaded the rows",
        )


def export_clean_rows(
    store: Store, uploads_df: DataFrame, run_id: str | None = None
) -> None:
    """Overwrite the CSV export of the pending sheets' descriptive columns, filling nulls with '-'."""
    parsed_df = parse_sheet_rows(
        read_sheets(get_pending_workbooks(uploads_df), HEADER_ROW)
    )
    formatted_df = parsed_df.withColumns(
        {name: F.col(name).cast("date").cast("string") for name in CONTRACT_DATES}
    )
    clean_df = formatted_df.fillna(
        MISSING_VALUE_PLACEHOLDER, EXPORT_COLUMNS
    ).withColumn(
        "complete",
        ~F.array_contains(F.array(*EXPORT_COLUMNS), MISSING_VALUE_PLACEHOLDER),
    )
    with logged_job(store, "COMMITMENTS_EXPORT", run_id) as job:
        job.transaction.replace(CLEAN_EXPORT, clean_df)


def aggregate_monthly_totals(df: DataFrame) -> DataFrame:
    """Sum committed space by site, type and month. Aggregate first so that only the totals are unpivoted."""
    monthly_aggs = [
        F.expr(
            f"""struct(DATE '{month_start}' AS month_start, nvl(sum({name}), 0) AS committed,
            count({name}) AS filled_cells, count(*) - count({name}) AS blank_cells)"""
        )
        for name, month_start in MONTHS.items()
    ]
    group_keys = ["site", "commitment_type"]
    totals_df = (
        df.fillna(MISSING_VALUE_PLACEHOLDER, group_keys)
        .groupBy(*group_keys)
        .agg(F.array(*monthly_aggs).alias("months"))
    )
    return totals_df.select(*group_keys, F.inline_outer("months"))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("upload_files", spread_by="path")


def commitments_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the newest pending workbook and return the commitments table."""
    store = Store.scratch(spark)
    load_workbooks(
        store, Inputs(spark, data_dir).table("upload_files"), newest_only=True
    )
    return store.read(COMMITMENTS).select("path", "sheet_row", *COLUMN_TYPES)


def commitments_backlog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending workbooks and return load statistics for each, ranked newest first."""
    store = Store.scratch(spark)
    load_workbooks(store, _read_uploads(spark, data_dir))
    workbooks_df = add_row_numbers(
        store.read(PROCESSED_WORKBOOKS),
        [],
        [F.desc("modified_at"), F.desc("path")],
        "load_order",
    )
    return (
        union_all([workbooks_df, store.read(COMMITMENTS)])
        .groupBy("path")
        .agg(
            F.max("load_order").alias("load_order"),
            F.when(F.count("reason") > 0, UNREADABLE).otherwise(LOADED).alias("status"),
            F.count("sheet_row").alias("rows_loaded"),
            F.count_distinct("contract").alias("contracts"),
            F.sum("average_2023").alias("average_2023_total"),
            F.max("contract_end").alias("latest_contract_end"),
        )
    )


def commitments_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned descriptive columns of all pending sheets to CSV and read them back."""
    store = Store.scratch(spark)
    export_clean_rows(store, _read_uploads(spark, data_dir))
    return store.read(CLEAN_EXPORT)


def commitments_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total committed space by site, type and month across all pending sheets."""
    return aggregate_monthly_totals(
        to_commitment_rows(
            read_sheets(
                get_pending_workbooks(_read_uploads(spark, data_dir)), HEADER_ROW
            )
        )
    )
