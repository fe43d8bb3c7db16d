"""Daily pallet occupancy per site, customer and storage type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import format_compact_timestamp
from rimelake.functions.numbers import total
from rimelake.functions.text import translate_values
from rimelake.plans.job_log import INSERT, logged_job
from rimelake.plans.kpi.measures import OCCUPANCY_COUNT_EXPR
from rimelake.plans.kpi.movements import STORAGE, select_dated_movements, is_late
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import ACCOUNT_KEY, ACCOUNT_DAY_KEY, TOTAL, columns_ddl
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

# Storage type code -> label.
STORAGE_LABELS = {"C": "COOLER", "F": "FREEZER", "D": "DRY"}
NO_STORAGE_TYPE = "N/A"

# Source systems that count one occupied pallet position per license plate number (LPN).
LPN_COUNTING_SYSTEMS = ("PWR", "P2", "PAU")

OCCUPANCY_TOTALS = [
    "customer_occupancy_total",
    "receipt_occupancy_total",
    "lpn_occupancy_total",
]

OCCUPANCY = Table(
    "pallet_occupancy",
    f"""report_date date, {columns_ddl([*ACCOUNT_KEY, "storage_type"], "string")}, {columns_ddl(OCCUPANCY_TOTALS, TOTAL)},
    last_processed timestamp_ntz, run_id string""",
    partition_by=("report_date",),
)


def storage_label(code: Column) -> Column:
    return F.coalesce(
        translate_values(code, STORAGE_LABELS), F.upper(code), F.lit(NO_STORAGE_TYPE)
    )


def compute_pallet_occupancy(movements: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Compute occupied pallet positions as billed, as received and by LPN, ignoring `kpi_exclude_flag`."""
    stock = select_dated_movements(movements, STORAGE, scope=scope)
    uses_lpn_count = F.col("source_system_code").isin(*LPN_COUNTING_SYSTEMS)
    receipt_occupancy = F.when(uses_lpn_count, F.col("lpn_count_calc")).otherwise(
        F.expr(OCCUPANCY_COUNT_EXPR)
    )
    return stock.groupBy(
        *ACCOUNT_DAY_KEY, storage_label(F.col("storage_type")).alias("storage_type")
    ).agg(
        total("billing_occupancy_count_calc").alias("customer_occupancy_total"),
        total(receipt_occupancy).alias("receipt_occupancy_total"),
        total("lpn_count_calc").alias("lpn_occupancy_total"),
    )


def load_occupancy(
    store: Store, movements: DataFrame, scope: Scope, run_id: str | None = None
) -> None:
    """Overwrite the occupancy for `scope`. The load is idempotent and leaves rows outside the scope unchanged."""
    with logged_job(store, "PALLET_OCCUPANCY", run_id) as job:
        audit_columns = {"last_processed": job.stamp, "run_id": F.lit(job.run_id)}
        occupancy = compute_pallet_occupancy(movements, scope).withColumns(
            audit_columns
        )
        counts = scope.replace_slice(job, OCCUPANCY, occupancy)
        job.log("Inserted the occupancy", INSERT, OCCUPANCY, counts["inserted"])


def _with_day_number(occupancy: DataFrame, *extra_columns: Column) -> DataFrame:
    date_key = (
        format_compact_timestamp(F.col("report_date"))
        .cast("bigint")
        .alias("report_date")
    )
    return occupancy.select(
        date_key, *ACCOUNT_KEY, "storage_type", *OCCUPANCY_TOTALS, *extra_columns
    )


def kpi_pallet_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load occupancy for all days and return the table with `report_date` as a yyyyMMdd integer."""
    store = Store.scratch(spark)
    load_occupancy(
        store, Inputs(spark, data_dir).table("inventory_consolidated"), Scope()
    )
    return _with_day_number(store.read(OCCUPANCY))


def kpi_occupancy_slice_reload(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 11, 6),
    last_day: date = date(2023, 11, 12),
) -> DataFrame:
    """Load occupancy from on-time movements, backfill a date range to include late ones, and return the table."""
    movements = Inputs(spark, data_dir).table("inventory_consolidated")
    store = Store.scratch(spark)
    load_occupancy(store, movements.filter(~is_late()), Scope(), run_id="1")
    load_occupancy(store, movements, Scope.between(first_day, last_day), run_id="2")
    return _with_day_number(
        store.read(OCCUPANCY), F.col("run_id").cast("int").alias("load_no")
    )
