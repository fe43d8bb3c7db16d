"""Silver to staging: append each interface's JSON files to its staging table exactly once."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import timestamp_literal, utc_now
from rimelake.operators.frames import union_all
from rimelake.plans.job_log import INSERT, logged_job, new_run_id
from rimelake.plans.parallel import run_in_parallel
from rimelake.plans.progress import get_loaded_folders, mark_loaded, get_pending_folders
from rimelake.plans.wms.conversion import (
    PROCESSED_FILES,
    RECORD_SCHEMA,
    SILVER,
    convert_files,
    new_entry_count,
    silver_partition_date,
)
from rimelake.plans.wms.interfaces import (
    STAGED_INTERFACES,
    classify_files,
    filter_by_interface,
    read_landed_xml,
)
from rimelake.plans.wms.parsing import PARSED, filter_well_formed_files
from rimelake.sources.schemas import SITE_KEY
from rimelake.sources.store import (
    LARGE_VALUE_WRITE_OPTIONS,
    Store,
    Table,
    parse_partition_values,
)

LOAD_STATUS = Table(
    "load_status",
    """load_date date, table_name string, exec_start timestamp_ntz, exec_end timestamp_ntz,
    files_processed bigint, run_id string""",
    format="json",
)

PENDING = "pending"
IN_PROGRESS = "in_progress"
LOADED = "loaded"


def staging_table(interface: str) -> Table:
    if interface not in STAGED_INTERFACES:
        raise ValueError(f"{interface} is not one of {', '.join(STAGED_INTERFACES)}.")
    schema = f"{RECORD_SCHEMA}, interface string, run_id string, load_date date"
    return Table(
        f"staging_{interface.lower()}",
        schema,
        partition_by=("load_date",),
        options=LARGE_VALUE_WRITE_OPTIONS,
    )


def lookback_days(run_date: date) -> list[date]:
    """Return the previous day and `run_date`, so scheduled loads pick up files converted just before midnight."""
    return [run_date - timedelta(1), run_date]


def load_interface(
    store: Store,
    interface: str,
    days: Collection[date] | None = None,
    run_id: str | None = None,
) -> None:
    """Stage an interface's pending silver folders for the given `days` (default: all).

    The folders are first marked as in progress. Their rows, one status row per day and their loaded
    state are then committed atomically, so an interrupted load resumes without creating duplicates.
    """
    table = staging_table(interface)
    with store.transaction() as transaction:
        pending_folders = get_pending_folders(transaction, SILVER, table, days)
        interface_folders = {
            folder
            for folder in pending_folders
            if parse_partition_values(folder)["interface"] == interface
        }
        claimed_folders = sorted(
            interface_folders.union(transaction.mark(_in_progress_key(table), []))
        )
        if not claimed_folders:
            return
        transaction.set_mark(_in_progress_key(table), claimed_folders)

    with logged_job(store, f"STAGING_{interface}", run_id) as job:
        transaction = job.transaction
        folders = transaction.mark(_in_progress_key(table))
        audit_columns = {
            "load_date": silver_partition_date(),
            "run_id": F.lit(job.run_id),
        }
        records = transaction.read(SILVER, folders).withColumns(audit_columns)
        staged_records = transaction.read(
            table, transaction.append(table, records, rebalance=False)
        )
        # Only one row per load date is collected to the driver.
        daily_counts = (
            staged_records.groupBy("load_date")
            .agg(F.count_if(F.col("chunk_no") == 1), F.count("*"))
            .collect()
        )
        run_metadata = {
            "table_name": interface,
            "exec_start": job.started_at,
            "exec_end": utc_now(),
            "run_id": job.run_id,
        }
        status_rows = [
            {"load_date": load_date, "files_processed": file_count, **run_metadata}
            for load_date, file_count, _ in daily_counts
        ]
        transaction.append_records(LOAD_STATUS, status_rows)
        mark_loaded(transaction, table, folders)
        transaction.set_mark(_in_progress_key(table), [])
        job.log(
            "Staged the pending records",
            INSERT,
            table,
            sum(row_count for _, _, row_count in daily_counts),
        )


def load_interfaces(
    store: Store,
    interfaces: Iterable[str] = tuple(STAGED_INTERFACES),
    days: Collection[date] | None = None,
    run_id: str | None = None,
) -> None:
    """Load several interfaces in parallel. A failed load does not stop the others."""
    run_id = run_id or new_run_id()
    run_in_parallel(
        store.spark,
        {
            name: partial(load_interface, store, name, days, run_id)
            for name in interfaces
        },
    )


def run_scheduled_loads(
    store: Store, run_date: date, run_id: str | None = None
) -> None:
    """Load every interface's pending files from the partitions for `run_date` and the previous day."""
    load_interfaces(store, days=lookback_days(run_date), run_id=run_id)


def read_staged_records(store: Store) -> DataFrame:
    """Return the union of all staging tables."""
    snapshot = store.snapshot()
    return union_all(snapshot.read(staging_table(name)) for name in STAGED_INTERFACES)


def get_file_states(store: Store) -> DataFrame:
    """Return the load state (pending, in_progress or loaded) of each converted file of the staged interfaces."""
    snapshot = store.snapshot()
    state_by_folder = {}
    for table in map(staging_table, STAGED_INTERFACES):
        state_by_folder |= dict.fromkeys(
            snapshot.mark(_in_progress_key(table), []), IN_PROGRESS
        )
        state_by_folder |= dict.fromkeys(get_loaded_folders(snapshot, table), LOADED)
    folders_by_state = {PENDING: [], IN_PROGRESS: [], LOADED: []}
    for folder in snapshot.folders(SILVER):
        folders_by_state[state_by_folder.get(folder, PENDING)].append(folder)
    records = union_all(
        snapshot.read(SILVER, folders_by_state[state]).withColumn("state", F.lit(state))
        for state in folders_by_state
    )
    files = records.filter(
        (F.col("chunk_no") == 1) & F.col("interface").isin(STAGED_INTERFACES)
    )
    return files.select(
        "path", "interface", silver_partition_date().alias("folder_day"), "state"
    )


def _in_progress_key(table: Table) -> str:
    return f"{IN_PROGRESS}/{table.name}"


def build_staged_store(spark: SparkSession, data_dir: str, *interfaces: str) -> Store:
    """Create a scratch store with all landed files of the given interfaces converted and staged."""
    store = Store.scratch(spark)
    convert_files(
        store, filter_by_interface(read_landed_xml(spark, data_dir), *interfaces)
    )
    load_interfaces(store, interfaces)
    return store


def silver_to_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all converted files, and count files, entries and records per interface, day and site."""
    records = read_staged_records(
        build_staged_store(spark, data_dir, *STAGED_INTERFACES)
    )
    return records.groupBy("interface", "load_date", *SITE_KEY).agg(
        F.count_distinct("filename").alias("n_files"),
        F.sum(new_entry_count()).alias("entries"),
        F.count("*").alias("records"),
    )


def staging_two_day_lookback(
    spark: SparkSession,
    data_dir: str,
    run_times: Collection[datetime] = (
        datetime(2023, 11, 6, 17),
        datetime(2023, 11, 7, 17),
    ),
) -> DataFrame:
    """Replay scheduled loads at `run_times` (UTC) and report which run loaded each file.

    A file that was never loaded is 'missed' if it predates the first run's lookback window, otherwise 'pending'.
    """
    store = Store.scratch(spark)
    files = filter_by_interface(read_landed_xml(spark, data_dir), *STAGED_INTERFACES)
    for run_no, run_time in enumerate(sorted(run_times), start=1):
        has_landed = F.col("modified_at") <= timestamp_literal(run_time)
        convert_files(store, files.filter(has_landed))
        run_scheduled_loads(store, run_time.date(), run_id=str(run_no))
        files = files.filter(~has_landed)

    first_chunks = read_staged_records(store).filter(F.col("chunk_no") == 1)
    loaded_files = first_chunks.select(
        "path", F.col("run_id").cast("int").alias("loaded_in_run")
    )
    converted_files = (
        store.read(PROCESSED_FILES)
        .filter(F.col("status") == PARSED)
        .join(loaded_files, "path", "left")
    )
    all_files = union_all(
        [converted_files, classify_files(filter_well_formed_files(files))]
    )
    is_missed = F.col("parsing_day") < min(lookback_days(min(run_times).date()))
    state = (
        F.when(F.col("loaded_in_run").isNotNull(), LOADED)
        .when(is_missed, "missed")
        .otherwise(PENDING)
    )
    partition_date = F.col("parsing_day").alias("folder_day")
    return all_files.select(
        "path", "interface", partition_date, state.alias("state"), "loaded_in_run"
    )
