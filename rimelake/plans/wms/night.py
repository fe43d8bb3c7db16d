"""End-to-end nightly pipeline: from landed XML, through staging and consolidation, to the KPI tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.plans.job_log import logged_job, new_run_id
from rimelake.plans.kpi.kpi_table import KPI_KEY, KPI_TABLE
from rimelake.plans.kpi.movements import (
    ADJUSTMENT_IN,
    ADJUSTMENT_OUT,
    NO_CUSTOMER,
    movement_day,
)
from rimelake.plans.kpi.nightly import refresh_kpis
from rimelake.plans.kpi.occupancy import OCCUPANCY
from rimelake.plans.parallel import run_in_parallel
from rimelake.plans.scope import Scope
from rimelake.plans.wms.consolidation import (
    CONSOLIDATED,
    CORRECTED_DAYS,
    DOCUMENT_SUBJECT_PREFIX,
    VERSIONS,
    get_latest_versions,
    update_consolidated,
)
from rimelake.plans.wms.conversion import convert_files
from rimelake.plans.wms.documents import (
    DOCUMENT_DETAILS,
    DOCUMENT_HEADERS,
    refresh_details,
    refresh_headers,
)
from rimelake.plans.wms.interfaces import read_landed_xml
from rimelake.plans.wms.staging import load_interfaces
from rimelake.sources.schemas import ACCOUNT_DAY_KEY, SITE_KEY, SITE_DAY_KEY, TOTAL
from rimelake.sources.store import Snapshot, Store
from rimelake.sources.tables import Inputs

_DOCUMENT_KEY = ["path", "doc_pos"]

_SUMMARY_MEASURES = [
    "current_units",
    "current_gross_weight",
    "current_pallets",
    "current_pallet_occupancy",
    "item_count",
    "in_units",
    "in_total_receipts",
    "in_pallets",
    "out_units",
    "out_total_orders",
    "out_pallets",
    "current_pallet_capacity",
    "out_cut_units",
    "avg_lead_time",
    "total_adjusted_units",
    "total_amc_adjusted_units",
]


def with_stored_facts(inputs: Inputs, snapshot: Snapshot) -> Inputs:
    """Return `inputs` with its four fact tables replaced by those built from XML, for use by any KPI job.

    Only the latest version of each document is included, regardless of status. Documents without an
    id are excluded. `cut_reason_code` is always null because the feed does not provide it.
    """
    movements = snapshot.read(CONSOLIDATED)
    adjustments = movements.filter(
        F.col("ref_type").isin(ADJUSTMENT_IN, ADJUSTMENT_OUT)
    )
    latest_versions = get_latest_versions(
        snapshot.read(VERSIONS).filter(
            F.col("subject").startswith(DOCUMENT_SUBJECT_PREFIX)
        )
    )
    latest_keys = latest_versions.select(
        "latest.path", F.col("latest.place").alias("doc_pos")
    )
    headers = snapshot.read(DOCUMENT_HEADERS).join(
        latest_keys, _DOCUMENT_KEY, "left_semi"
    )
    lines = snapshot.read(DOCUMENT_DETAILS).filter(F.col("inventory_pos") == 1)
    lines = lines.join(headers.select(*_DOCUMENT_KEY, "customer_id"), _DOCUMENT_KEY)
    return inputs.replacing(
        inventory_consolidated=movements,
        inventory_transaction=adjustments.withColumnRenamed(
            "actual_rcpt_ship_date", "transaction_date"
        ),
        document_hdr=headers.withColumn("day_of_ship_rcv", movement_day()),
        document_dtl=lines.selectExpr(
            "*", "line_pos AS internal_id", "CAST(NULL AS string) AS cut_reason_code"
        ),
    )


def run_nightly_pipeline(
    store: Store,
    files: DataFrame,
    inputs: Inputs,
    report_scope: Scope | None = None,
    run_id: str | None = None,
) -> None:
    """Ingest all new `files`, then compute KPIs for the data reported in `report_scope` (default: yesterday).

    `inputs` supplies customers, facilities and settings. KPIs are computed per site for each report
    date and for the dates on which the reported movements occurred. They are also recomputed for every
    date that a corrected movement previously contributed to, so an order that is emptied or moved to
    another date leaves no stale values. Every step checkpoints its progress, so a restart with the
    same `run_id` runs only the remaining work.
    """
    run_id, report_scope = run_id or new_run_id(), report_scope or Scope.yesterday()
    convert_files(store, files, run_id=run_id)
    load_interfaces(store, run_id=run_id)
    steps = {
        "headers": lambda: refresh_headers(store, run_id, only_new=True),
        "details": lambda: refresh_details(store, run_id, only_new=True),
        "movements": lambda: update_consolidated(store, run_id),
    }
    run_in_parallel(store.spark, steps)

    snapshot = store.snapshot()
    report_dates = (
        None if report_scope.days is None else sorted(map(str, report_scope.days))
    )
    checkpoint = {
        "run": run_id,
        "days": report_dates,
        "site": list(report_scope.site or ()),
        "up_to": snapshot.folders(VERSIONS)[-1:],
    }
    if snapshot.mark("night") == checkpoint:
        return
    with logged_job(store, "NIGHTLY_KPIS", run_id) as job:
        trimmed_site_key = {name: F.trim(name) for name in SITE_KEY}
        movements = report_scope.restrict(
            snapshot.read(CONSOLIDATED).withColumns(trimmed_site_key)
        )
        site_days = movements.withColumn(
            "report_date", F.explode(F.array("report_date", movement_day()))
        )
        site_days = site_days.select(*SITE_DAY_KEY).unionByName(
            snapshot.read(CORRECTED_DAYS).withColumns(trimmed_site_key)
        )
        refresh_scope = replace(
            Scope.of_site_days(site_days.dropna(subset="report_date")), withdraws=True
        )
        refresh_kpis(job, with_stored_facts(inputs, snapshot), refresh_scope)
        job.transaction.retire(CORRECTED_DAYS, snapshot.folders(CORRECTED_DAYS))
        job.transaction.set_mark("night", checkpoint)


def summarize_nightly_run(store: Store) -> DataFrame:
    """Return the main KPI measures joined with the stored occupancy per customer and site."""
    customer_with_rollup = F.explode(
        F.array_distinct(F.array("customer_id", F.lit(NO_CUSTOMER)))
    )
    grouped_occupancy = (
        store.read(OCCUPANCY)
        .withColumn("customer_id", customer_with_rollup)
        .groupBy(*ACCOUNT_DAY_KEY)
    )
    kpis = store.read(KPI_TABLE).join(
        grouped_occupancy.agg(F.sum("lpn_occupancy_total").alias("places")),
        ACCOUNT_DAY_KEY,
        "left",
    )
    return kpis.select(
        *KPI_KEY,
        *_SUMMARY_MEASURES,
        F.zeroifnull("places").cast(TOTAL).alias("lpn_occupancy_total"),
    )


def gold_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline for all dates on an empty store and return the KPI summary."""
    store = Store.scratch(spark)
    run_nightly_pipeline(
        store, read_landed_xml(spark, data_dir), Inputs(spark, data_dir), Scope()
    )
    return summarize_nightly_run(store)
