"""Item master with one current row per item, used to enrich stock movements with storage type and weight."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.merge import KeyedTable
from rimelake.plans.job_log import MERGE, logged_job
from rimelake.plans.progress import IncrementalCursor
from rimelake.plans.wms.flatten import flatten_items
from rimelake.plans.wms.staging import build_staged_store, staging_table
from rimelake.sources.schemas import ACCOUNT_KEY, QUANTITY, columns_ddl
from rimelake.sources.store import Store, Table

ITEM_KEY = [*ACCOUNT_KEY, "item_id"]
POUNDS_PER_KILOGRAM = Decimal("2.2046")

_VERSION_ORDER = ["modified_at", "path", "entry_pos"]
_ATTRIBUTE_COLUMNS = ["description", "storage_type", "gross_weight_lb"]


def _get_latest_item_versions(items: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_VERSION_ORDER, *_ATTRIBUTE_COLUMNS)).alias("latest")
    return (
        items.groupBy(*ITEM_KEY)
        .agg(latest, F.sum("versions").alias("versions"))
        .select(*ITEM_KEY, "latest.*", "versions")
    )


ITEM_MASTER = KeyedTable(
    Table(
        "item_master",
        f"""{columns_ddl([*ITEM_KEY, "path", "description", "storage_type"], "string")}, gross_weight_lb {QUANTITY},
        versions bigint, modified_at timestamp_ntz, entry_pos int""",
    ),
    _get_latest_item_versions,
)


def refresh_item_master(store: Store, run_id: str | None = None) -> None:
    """Upsert newly staged items into the item master. The latest entry overwrites all of an item's attributes.

    Weights without a unit default to pounds; weights in units other than LB or KG become null. If a
    folder has been removed from the staging table, the master is rebuilt from the full table.
    """
    master_table = ITEM_MASTER.table
    cursor = IncrementalCursor(
        store.snapshot(), staging_table("ITEMINFO"), master_table
    )
    if cursor.is_empty:
        return
    with logged_job(store, "ITEM_MASTER", run_id) as job:
        transaction = job.transaction
        records, is_full_refresh = cursor.take(transaction)
        if is_full_refresh:
            transaction.retire(master_table, transaction.folders(master_table))
        unit = F.coalesce("weight_uom", F.lit("LB"))
        weight_lb = F.col("gross_weight") * F.when(
            unit == "KG", POUNDS_PER_KILOGRAM
        ).when(unit == "LB", Decimal(1))
        items = flatten_items(records).dropna(subset=ITEM_KEY)
        items = items.withColumns(
            {"gross_weight_lb": weight_lb.try_cast(QUANTITY), "versions": F.lit(1)}
        )
        merged_count = ITEM_MASTER.upsert(transaction, _get_latest_item_versions(items))
        job.log("Merged the newly staged items", MERGE, master_table, merged_count)


def item_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert and stage all landed item files, and return the refreshed item master."""
    store = build_staged_store(spark, data_dir, "ITEMINFO")
    refresh_item_master(store)
    return ITEM_MASTER.read(store.snapshot()).select(
        *ITEM_KEY, "path", *_ATTRIBUTE_COLUMNS, "versions"
    )
