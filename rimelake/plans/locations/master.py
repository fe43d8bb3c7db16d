"""Prune staged location deliveries and refresh the master table from the remaining rows.

A delivery is a full snapshot of one site's locations. Both tables are partitioned by site, so a delivery
overwrites only its own partition. The data can be heavily skewed by site, so each site's latest
delivery is selected by aggregating and joining back rather than with a window partitioned by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.text import safe_directory_name
from rimelake.operators.joins import Lookup
from rimelake.operators.merge import get_affected_folders
from rimelake.plans.job_log import DELETE, Job, logged_job, new_run_id
from rimelake.plans.progress import get_loaded_folders, set_loaded_folders
from rimelake.session import materialize
from rimelake.sources.schemas import (
    LOCATION_ATTRIBUTES,
    SITE_KEY,
    STAGED_LOCATIONS,
    columns_ddl,
)
from rimelake.sources.store import Store, Table, Transaction
from rimelake.sources.tables import Inputs

DELIVERY_KEY = [*SITE_KEY, "parsing_date"]
SITE_PARTITION_COLUMN = "site"

LOCATION_STAGING = Table(
    "location_staging",
    f"{STAGED_LOCATIONS}, {SITE_PARTITION_COLUMN} string",
    partition_by=(SITE_PARTITION_COLUMN,),
)

LOCATION_MASTER = Table(
    "location_master",
    f"""{columns_ddl(SITE_KEY, "string")}, {LOCATION_ATTRIBUTES}, wms_create_dt timestamp_ntz,
    parsing_date string, load_dt timestamp_ntz, run_id string, {SITE_PARTITION_COLUMN} string""",
    partition_by=(SITE_PARTITION_COLUMN,),
)


def with_site_partition(df: DataFrame) -> DataFrame:
    """Add the site partition column, suffixed with the source system code's length to keep it unambiguous."""
    return df.withColumn(
        SITE_PARTITION_COLUMN,
        safe_directory_name(
            F.concat_ws("-", *SITE_KEY, F.length("source_system_code"))
        ),
    )


def stage_and_prune(
    store: Store, deliveries: DataFrame, run_id: str | None = None
) -> None:
    """Load complete `deliveries` into the staging table, keeping only the latest for each site.

    A resent delivery replaces its stored copy only if it has more rows.
    """
    with logged_job(store, "PRUNE_LOCATION_STAGING", run_id) as job:
        transaction = job.transaction
        incoming = materialize(with_site_partition(_get_latest_deliveries(deliveries)))
        existing = _get_latest_deliveries(
            _read_site_partitions(transaction, LOCATION_STAGING, incoming)
        )
        sites = incoming.join(
            existing.select(*SITE_KEY, F.col("latest").alias("held")), SITE_KEY, "left"
        )
        updates = sites.filter(F.coalesce(F.col("latest") > F.col("held"), F.lit(True)))
        updates = Lookup(
            updates.select(
                *SITE_KEY, SITE_PARTITION_COLUMN, "latest.parsing_date", "held.rows"
            ),
            DELIVERY_KEY,
        )
        inserted_count = 0
        if not updates.is_empty:
            transaction.retire(
                LOCATION_STAGING,
                get_affected_folders(transaction, LOCATION_STAGING, updates.rows),
            )
            inserted_count = job.insert(
                LOCATION_STAGING,
                updates.join_onto(deliveries),
                "Kept each site's latest delivery",
            )
        candidate_total = (
            incoming.select("rows")
            .union(updates.rows.select("rows"))
            .select(F.zeroifnull(F.sum("rows")))
        )
        job.log(
            "Deleted superseded deliveries",
            DELETE,
            LOCATION_STAGING,
            candidate_total.first()[0] - inserted_count,
        )


def _get_latest_deliveries(staged: DataFrame) -> DataFrame:
    counts_by_site = (
        staged.groupBy(*DELIVERY_KEY).agg(F.count("*").alias("rows")).groupBy(*SITE_KEY)
    )
    return counts_by_site.agg(
        F.max(F.struct("parsing_date", "rows")).alias("latest"),
        F.sum("rows").alias("rows"),
    )


def _read_site_partitions(
    transaction: Transaction, table: Table, sites: DataFrame
) -> DataFrame:
    return transaction.read(table, get_affected_folders(transaction, table, sites))


def refresh_master(
    store: Store, deliveries: DataFrame, run_id: str | None = None
) -> None:
    """Stage and prune `deliveries`, then refresh the master table from unprocessed staging folders."""
    run_id = run_id or new_run_id()
    stage_and_prune(store, deliveries, run_id)
    with logged_job(store, "LOCATION_MASTER", run_id) as job:
        transaction = job.transaction
        staged_folders = transaction.folders(LOCATION_STAGING)
        if new_folders := sorted(
            set(staged_folders) - set(get_loaded_folders(transaction, LOCATION_MASTER))
        ):
            replace_newer_sites(
                job,
                transaction.read(LOCATION_STAGING, new_folders).drop(
                    SITE_PARTITION_COLUMN
                ),
            )
            set_loaded_folders(transaction, LOCATION_MASTER, staged_folders)


def replace_newer_sites(job: Job, staged: DataFrame) -> None:
    """Overwrite the master partition of each site that has a newer export in the pruned `staged` rows.

    Only rows created on the last day of a site's export are loaded. Exports with an older or equal
    timestamp are ignored, so the operation is idempotent.
    """
    transaction = job.transaction
    staged = staged.withColumnRenamed("create_date", "wms_create_dt")
    incoming = materialize(
        with_site_partition(
            staged.groupBy(*SITE_KEY).agg(F.max("wms_create_dt").alias("exported_at"))
        )
    )
    master_by_site = _read_site_partitions(
        transaction, LOCATION_MASTER, incoming
    ).groupBy(*SITE_KEY)
    existing = master_by_site.agg(
        F.max("wms_create_dt").alias("held_at"), F.count("*").alias("held_rows")
    )
    is_newer = F.coalesce(
        F.col("exported_at") > F.col("held_at"), F.col("exported_at").isNotNull()
    )
    updates = Lookup(
        incoming.join(existing, SITE_KEY, "left").filter(is_newer), SITE_KEY
    )
    if updates.is_empty:
        return
    stale_folders = get_affected_folders(transaction, LOCATION_MASTER, updates.rows)
    transaction.retire(LOCATION_MASTER, stale_folders)
    deleted_count = (
        updates.rows.select(F.sum("held_rows")).first()[0] if stale_folders else 0
    )
    job.log("Deleted outdated sites", DELETE, LOCATION_MASTER, deleted_count)
    new_rows = filter_created_on_export_day(updates.join_onto(staged)).withColumns(
        {"load_dt": job.stamp, "run_id": F.lit(job.run_id)}
    )
    job.insert(LOCATION_MASTER, new_rows, "Inserted newer sites")


def filter_created_on_export_day(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("wms_create_dt").cast("date") == F.col("exported_at").cast("date")
    )


def location_staging_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pruned staging table and return a summary of retained and deleted rows per site."""
    staged = Inputs(spark, data_dir).table("location_stg")
    store = Store.scratch(spark)
    stage_and_prune(store, staged)
    counts_by_site = staged.groupBy(*DELIVERY_KEY).count().groupBy(*SITE_KEY)
    input_stats = counts_by_site.agg(
        F.count("*").alias("deliveries"), F.sum("count").alias("rows")
    )
    retained_stats = (
        store.read(LOCATION_STAGING)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("rows_kept"),
            F.count_distinct("location_id").alias("locations"),
            F.max("create_date").alias("latest_create_date"),
        )
    )
    rows_deleted = (F.col("rows") - F.col("rows_kept")).alias("rows_deleted")
    site_stats = retained_stats.join(input_stats, SITE_KEY)
    return site_stats.select(
        *DELIVERY_KEY,
        "deliveries",
        "rows_kept",
        rows_deleted,
        "locations",
        "latest_create_date",
    )


def location_master_refresh(
    spark: SparkSession, data_dir: str, first_refresh_before: str = "20231106"
) -> DataFrame:
    """Return the master table after two refreshes: deliveries before `first_refresh_before`, then all deliveries."""
    staged = Inputs(spark, data_dir).table("location_stg")
    store = Store.scratch(spark)
    refresh_master(
        store, staged.filter(F.col("parsing_date") < first_refresh_before), run_id="1"
    )
    refresh_master(store, staged, run_id="2")
    master = store.read(LOCATION_MASTER).withColumn(
        "refresh_no", F.col("run_id").cast("int")
    )
    return master.drop("parsing_date", "load_dt", "run_id", SITE_PARTITION_COLUMN)
