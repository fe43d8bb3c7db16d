"""Load staged files of manually entered KPIs into the manual KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimelake.plans.kpi.manual import (
    MANUAL_KPIS,
    STAGED_SCHEMA,
    SUBMISSION_KEY,
    load_manual_kpis,
    parse_filename_parts,
    parse_submissions,
)
from rimelake.plans.scope import Scope
from rimelake.plans.wms.flatten import occupancy_rows
from rimelake.plans.wms.staging import build_staged_store, staging_table
from rimelake.sources.schemas import ACCOUNT_KEY, QUANTITY
from rimelake.sources.store import Store

INTERFACE = "MANUAL_KPI"


def read_staged_manual_kpis(store: Store) -> DataFrame:
    """Return one row per staged customer entry, in the `load_manual_kpis` input schema. Missing fields are null."""
    details = occupancy_rows(store.read(staging_table(INTERFACE)))
    report_date = F.col("report_date").cast("string").alias("report_date")
    by_customer = details.groupBy(
        "path",
        "kpi_pos",
        "customer_pos",
        "filename",
        report_date,
        *ACCOUNT_KEY,
        "current_units",
    )
    total_occupancy = (
        F.sum("occupancy").try_cast(QUANTITY).alias("current_pallet_occupancy_total")
    )
    return by_customer.agg(total_occupancy).to(StructType.fromDDL(STAGED_SCHEMA))


def load_manual_files(
    store: Store, scope: Scope | None = None, run_id: str | None = None
) -> None:
    """Overwrite the manual KPIs for the report dates in `scope` (default: yesterday) from the staged files."""
    load_manual_kpis(store, read_staged_manual_kpis(store), scope, run_id)


def kpi_manual_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed manual KPI files and return each loaded row with its count of dropped duplicates."""
    store = build_staged_store(spark, data_dir, INTERFACE)
    load_manual_files(store, Scope())
    duplicate_counts = (
        parse_submissions(read_staged_manual_kpis(store))
        .groupBy(*SUBMISSION_KEY)
        .agg((F.count("*") - 1).alias("rows_left_out"))
    )
    loaded_kpis = (
        store.read(MANUAL_KPIS)
        .withColumns(parse_filename_parts())
        .join(duplicate_counts, SUBMISSION_KEY)
    )
    measure_columns = ["current_units", "current_pallet_occupancy", "in_loads_total"]
    return loaded_kpis.select(
        "report_date", "filename", *ACCOUNT_KEY, *measure_columns, "rows_left_out"
    )
