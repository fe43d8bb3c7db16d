"""Staging to gold: consolidate snapshots, documents and adjustments into one stock movement table.

The output has the columns that the KPI jobs read. Business rules:

- A snapshot entry is a STORAGE movement, a document stock entry is an ORDER or RECEIPT movement,
  and an adjustment entry is an ADJUSTMENT IN or OUT.
- Movements are versioned by the `subject` key: the id of a document or adjustment, or the date and
  pallet label of snapshot stock, since one day's stock may span several files. Only the latest
  version of a subject is kept, even if it has no entries. Records without an id fall back to a key
  built from their file path and position.
- Storage type and gross weight, in pounds, come from the current item master.
- A pallet label (LPN) represents one pallet in one location. Its pallet count is split evenly
  across the entries that share it.
- Movements from open or cancelled documents, or without a timestamp or parseable units, are kept,
  with the exclusion reason in `kpi_exclude_flag`.

Runs are incremental. Each run flattens only the newly staged folders, appends their movements, and
rewrites only the date partitions that contain a superseded subject or an item whose master record
has changed. It records the affected sites and dates so that their KPIs can be recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.frames import union_all
from rimelake.operators.joins import Lookup
from rimelake.operators.merge import get_affected_folders
from rimelake.plans.job_log import INSERT, Job, logged_job, new_run_id
from rimelake.plans.kpi.measures import (
    DISTINCT_COUNT_MEASURES,
    label_site_totals,
    aggregate_daily_measures,
)
from rimelake.plans.kpi.movements import STORAGE, filter_kpi_movements, movement_day
from rimelake.plans.kpi.orders import DISPATCHED
from rimelake.plans.progress import IncrementalCursor
from rimelake.plans.wms.documents import detail_rows
from rimelake.plans.wms.flatten import (
    STOCK_FIELDS,
    adjustment_rows,
    with_file_fields,
    snapshot_rows,
)
from rimelake.plans.wms.items import ITEM_KEY, ITEM_MASTER, refresh_item_master
from rimelake.plans.wms.staging import build_staged_store, staging_table
from rimelake.session import materialize
from rimelake.sources.schemas import MOVEMENTS, QUANTITY, SITE_KEY, columns_ddl
from rimelake.sources.store import Store, Table, Transaction

CONSOLIDATED = Table(
    "inventory_consolidated",
    f"{MOVEMENTS}, {columns_ddl(['lpn', 'path', 'reason_code', 'subject'], 'string')}",
    partition_by=("report_date",),
)

# History of each subject's latest versions. A version's `report_date` is the partition that holds its movements.
VERSIONS = Table(
    "inventory_versions",
    f"""{columns_ddl([*SITE_KEY, "subject"], "string")},
    version struct<modified_at: timestamp_ntz, path: string, place: int, report_date: date>""",
)

# Sites and dates of movements that were later superseded or updated from the item master. Cleared by the nightly run.
CORRECTED_DAYS = Table(
    "inventory_corrected_days", f"report_date date, {columns_ddl(SITE_KEY, 'string')}"
)

SOURCES = ("SNAPSHOT", "DOCUMENT", "ADJUSTMENT", "ITEMINFO")
COMPLETED_STATUSES = (DISPATCHED, "RECEIVED")
DOCUMENT_SUBJECT_PREFIX = "document/"

_SUBJECT_KEY = [*SITE_KEY, "subject"]
_PALLET_COUNTS = [
    "lpn_count_calc",
    "receipt_pallet_count_calc",
    "receipt_occupancy_count_calc",
    "billing_occupancy_count_calc",
]


def update_consolidated(store: Store, run_id: str | None = None) -> None:
    """Incrementally update the item master and the movement table. Any sequence of runs produces the same rows."""
    run_id = run_id or new_run_id()
    snapshot = store.snapshot()
    refresh_item_master(store, run_id)
    cursors = {
        name: IncrementalCursor(snapshot, staging_table(name), CONSOLIDATED)
        for name in SOURCES
    }
    if all(cursor.is_empty for cursor in cursors.values()):
        return
    with logged_job(store, "INVENTORY_CONSOLIDATION", run_id) as job:
        new_records = {
            name: cursor.take(job.transaction)[0] for name, cursor in cursors.items()
        }
        entry_dfs = [
            _build_stock_entries(new_records["SNAPSHOT"]),
            _build_shipment_entries(new_records["DOCUMENT"]),
            _build_adjustment_entries(new_records["ADJUSTMENT"]),
        ]
        _apply_staged_entries(
            job,
            materialize(union_all(entry_dfs)),
            items_changed=not cursors["ITEMINFO"].is_empty,
        )


def _apply_staged_entries(job: Job, entries: DataFrame, items_changed: bool) -> None:
    transaction = job.transaction
    newer_versions = _find_newer_versions(transaction, entries)
    latest_entries = newer_versions.join_onto(entries).filter(
        (F.col("version") == F.col("latest")) & F.col("is_entry")
    )
    item_master = ITEM_MASTER.read(transaction).select(
        *ITEM_KEY, "gross_weight_lb", F.col("storage_type").alias("stored_as")
    )
    item_lookup = Lookup(item_master, ITEM_KEY)
    weight = (F.col("units") * F.col("gross_weight_lb")).try_cast(QUANTITY)

    def find_stale_movements(movements: DataFrame) -> DataFrame:
        is_current = F.col("storage_type").eqNullSafe(F.col("stored_as")) & F.col(
            "gross_weight"
        ).eqNullSafe(weight)
        return item_lookup.join_onto(movements, "left").filter(~is_current)

    affected_dates = newer_versions.rows.select(
        F.col("held.report_date").alias("report_date")
    )
    if items_changed:
        affected_dates = affected_dates.union(
            find_stale_movements(transaction.read(CONSOLIDATED)).select("report_date")
        )
    folders = get_affected_folders(transaction, CONSOLIDATED, affected_dates)
    existing = transaction.read(CONSOLIDATED, folders)
    retained = newer_versions.join_onto(existing, "left_anti")
    if folders:
        corrected = union_all(
            [
                newer_versions.join_onto(existing, "left_semi"),
                find_stale_movements(retained),
            ]
        )
        transaction.append(
            CORRECTED_DAYS,
            corrected.select(movement_day().alias("report_date"), *SITE_KEY).distinct(),
        )

    merged = item_lookup.join_onto(
        union_all([retained, _to_movements(latest_entries)]), "left"
    )
    merged = merged.withColumns(
        {"storage_type": F.col("stored_as"), "gross_weight": weight}
    )
    write_result = transaction.replace(
        CONSOLIDATED, merged, folders, {"new": F.col("is_entry")}
    )
    transaction.append(
        VERSIONS, newer_versions.rows.withColumnRenamed("latest", "version")
    )
    job.log(
        "Added the newly staged movements",
        INSERT,
        CONSOLIDATED,
        write_result.counts["new"],
    )


def _find_newer_versions(transaction: Transaction, entries: DataFrame) -> Lookup:
    """Return subjects that are new or whose `latest` version in `entries` is newer than the stored one (`held`)."""
    incoming = Lookup(get_latest_versions(entries), _SUBJECT_KEY)
    history = incoming.join_onto(transaction.read(VERSIONS), "left_semi")
    existing = get_latest_versions(history).withColumnRenamed("latest", "held")
    is_newer = F.coalesce(F.col("latest") > F.col("held"), F.lit(True))
    return Lookup(
        incoming.rows.join(existing, _SUBJECT_KEY, "left").filter(is_newer),
        _SUBJECT_KEY,
    )


def get_latest_versions(df: DataFrame) -> DataFrame:
    return df.groupBy(*_SUBJECT_KEY).agg(F.max("version").alias("latest"))


def _to_movements(entries: DataFrame) -> DataFrame:
    pallet_key = [*_SUBJECT_KEY, "ref_type", "lpn"]
    lpn_counts = (
        entries.filter(F.col("lpn").isNotNull())
        .groupBy(*pallet_key)
        .agg(F.count("*").alias("sharers"))
    )
    pallet_fraction = F.when(
        F.col("lpn").isNotNull(), 1 / F.coalesce("sharers", F.lit(1))
    ).cast(QUANTITY)
    exclude_reason = F.when(F.isnull("actual_rcpt_ship_date"), "NO_TIME").when(
        F.isnull("units"), "NO_UNITS"
    )
    return (
        Lookup(lpn_counts.filter(F.col("sharers") > 1), pallet_key)
        .join_onto(entries, "left")
        .withColumns(
            {
                "report_date": F.col("version.report_date"),
                "path": F.col("version.path"),
                "kpi_exclude_flag": F.coalesce("kpi_exclude_flag", exclude_reason),
                **dict.fromkeys(_PALLET_COUNTS, pallet_fraction),
            }
        )
    )


def _build_stock_entries(records: DataFrame) -> DataFrame:
    stock_key = F.coalesce(
        "lpn", F.to_json(F.array("customer_id", "item_id", "whse_lot_number"))
    )
    derived_columns = {
        "ref_type": F.lit(STORAGE),
        "actual_rcpt_ship_date": F.col("snapshot_date").cast("timestamp_ntz"),
    }
    subject = F.concat(F.lit("stock/"), "snapshot_date", stock_key)
    return (
        snapshot_rows(records)
        .withColumns(derived_columns)
        .select(*_version_columns(subject), *_movement_columns(F.lit(True)))
    )


def _build_shipment_entries(records: DataFrame) -> DataFrame:
    exclude_reason = F.when(F.col("status").isin(*COMPLETED_STATUSES), None).otherwise(
        "NOT_COMPLETED"
    )
    details = detail_rows(records).withColumns(
        {"ref_type": F.col("document_type"), "kpi_exclude_flag": exclude_reason}
    )
    subject = F.concat(
        F.lit(DOCUMENT_SUBJECT_PREFIX),
        "hdr_internal_id",
        F.lit("/"),
        F.coalesce("document_type", F.lit("")),
    )
    entry_columns = [
        *_movement_columns(F.col("is_entry")),
        "hdr_internal_id",
        "kpi_exclude_flag",
    ]
    return details.select(*_version_columns(subject, F.col("doc_pos")), *entry_columns)


def _build_adjustment_entries(records: DataFrame) -> DataFrame:
    subject = F.concat(F.lit("adjustment/"), "hdr_internal_id")
    adjustments = adjustment_rows(records).withColumnRenamed(
        "transaction_date", "actual_rcpt_ship_date"
    )
    headers = with_file_fields(
        records.filter(F.col("chunk_no") == 1),
        "ADJUSTMENT",
        hdr_internal_id="internal_id",
    )
    entries = adjustments.select(
        *_version_columns(subject),
        *_movement_columns(F.lit(True)),
        "hdr_internal_id",
        "reason_code",
    )
    return union_all([entries, headers.select(*_version_columns(subject))])


def _version_columns(
    subject: Column, position_in_file: Column | None = None
) -> list[Column | str]:
    position = F.lit(1) if position_in_file is None else position_in_file
    version = F.struct(
        "modified_at",
        "path",
        position.alias("place"),
        F.col("load_date").alias("report_date"),
    )
    fallback_subject = F.concat_ws("/", F.lit("file"), "path", position)
    return [
        *SITE_KEY,
        F.coalesce(subject, fallback_subject).alias("subject"),
        version.alias("version"),
    ]


def _movement_columns(is_entry: Column) -> list[Column | str]:
    """Return the movement columns. Rows where `is_entry` is false are placeholders that only carry a version."""
    return [
        *STOCK_FIELDS,
        "ref_type",
        "actual_rcpt_ship_date",
        is_entry.alias("is_entry"),
    ]


def inventory_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated stock movements from all landed snapshots, documents and adjustments."""
    store = build_staged_store(spark, data_dir, *SOURCES)
    update_consolidated(store)
    return store.read(CONSOLIDATED).drop("subject")


def kpi_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs per customer, with site totals, end to end from the landed XML files."""
    kpi_movements = filter_kpi_movements(inventory_consolidation(spark, data_dir))
    quantity_measures = [
        f"{flow}_{name}"
        for flow in ("current", "out", "in")
        for name in ("units", "pallets")
    ]
    return label_site_totals(
        aggregate_daily_measures(
            kpi_movements, [*quantity_measures, *DISTINCT_COUNT_MEASURES]
        )
    )
