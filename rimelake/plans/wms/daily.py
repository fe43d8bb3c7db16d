"""Daily load: run all staging loads and their downstream steps, then write the completeness report."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.frames import create_values_df
from rimelake.plans.job_log import new_run_id
from rimelake.plans.parallel import run_in_parallel
from rimelake.plans.wms.completeness import get_arrival_days, write_completeness_report
from rimelake.plans.wms.conversion import convert_files
from rimelake.plans.wms.documents import refresh_details, refresh_headers
from rimelake.plans.wms.interfaces import STAGED_INTERFACES, read_landed_xml
from rimelake.plans.wms.location_files import apply_location_files
from rimelake.plans.wms.staging import LOAD_STATUS, load_interface
from rimelake.sources.store import Store

DOWNSTREAM_STEPS = {
    "DOCUMENT": {
        "headers": partial(refresh_headers, only_new=True),
        "details": partial(refresh_details, only_new=True),
    },
    "LOCATION_MASTER": {"master": apply_location_files},
}


def run_daily_load(
    store: Store,
    load_days: Collection[date] | None = None,
    report_days: Collection[date] | None = None,
    run_id: str | None = None,
) -> None:
    """Load pending files for `load_days` (default: all), and report on `report_days` (default: yesterday).

    A failed load is logged without blocking the other loads or the report, and its error is raised at
    the end. Each step tracks its own progress, so a restart runs only the remaining work.
    """
    run_id = run_id or new_run_id()

    def run_interface_pipeline(interface: str) -> None:
        load_interface(store, interface, load_days, run_id)
        downstream_steps = DOWNSTREAM_STEPS.get(interface, {})
        run_in_parallel(
            store.spark,
            {
                name: partial(step, store, run_id)
                for name, step in downstream_steps.items()
            },
        )

    try:
        run_in_parallel(
            store.spark,
            {name: partial(run_interface_pipeline, name) for name in STAGED_INTERFACES},
        )
    finally:
        loads = store.read(LOAD_STATUS).select(
            "load_date", "table_name", "files_processed"
        )
        write_completeness_report(
            store, loads.toDF("report_day", "interface", "n_files"), report_days, run_id
        )


def summarize_loads(store: Store) -> DataFrame:
    """Summarise each interface's load dates, total file count and file count on the latest load date."""
    daily_counts = (
        store.read(LOAD_STATUS)
        .groupBy("table_name", "load_date")
        .agg(F.sum("files_processed").alias("files"))
    )
    expected_interfaces = create_values_df(store.spark, "table_name", STAGED_INTERFACES)
    return (
        daily_counts.unionByName(expected_interfaces, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.count("load_date").alias("load_days"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
            F.zeroifnull(F.sum("files")).alias("files_processed"),
            F.zeroifnull(F.max_by("files", "load_date")).alias("files_on_last_date"),
        )
    )


def staging_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert and load all landed files into a scratch store, and summarise the load-status table."""
    store = Store.scratch(spark)
    convert_files(store, read_landed_xml(spark, data_dir))
    run_daily_load(store, report_days=get_arrival_days(spark, data_dir))
    return summarize_loads(store)
