"""Load staged location files into the location master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.joins import filter_max_per_key
from rimelake.plans.job_log import DELETE, logged_job
from rimelake.plans.locations.master import LOCATION_MASTER, replace_newer_sites
from rimelake.plans.wms.conversion import convert_files
from rimelake.plans.wms.flatten import location_rows
from rimelake.plans.wms.interfaces import (
    classify_files,
    filter_by_interface,
    read_landed_xml,
)
from rimelake.plans.wms.staging import load_interface, staging_table
from rimelake.sources.schemas import SITE_KEY
from rimelake.sources.store import Store

INTERFACE = "LOCATION_MASTER"


def apply_location_files(store: Store, run_id: str | None = None) -> None:
    """Prune staging to each site's latest files, and update the master where those files are newer.

    Each file is a full snapshot of its site's locations, so older files are not needed. Both changes
    are committed atomically. This is a no-op if no new files have been staged.
    """
    table = staging_table(INTERFACE)
    snapshot = store.snapshot()
    checkpoint_key = f"pruned/{table.name}"
    if snapshot.mark(checkpoint_key, []) == snapshot.folders(table):
        return
    with logged_job(store, "LOCATION_FILES", run_id) as job:
        transaction = job.transaction
        staged_records = transaction.read(table)
        retained_count = job.rebuild(
            table,
            filter_max_per_key(staged_records, SITE_KEY, "parsing_date"),
            "Kept each site's latest files",
        )
        job.log(
            "Deleted superseded files",
            DELETE,
            table,
            staged_records.count() - retained_count,
        )
        transaction.set_mark(checkpoint_key, transaction.folders(table))
        locations = location_rows(transaction.read(table))
        replace_newer_sites(
            job, locations.withColumnRenamed("dimension_uom", "linear_uom")
        )


def location_master_from_xml(
    spark: SparkSession, data_dir: str, first_load_before: str = "20231106"
) -> DataFrame:
    """Return the location master after two loads: files that arrived before `first_load_before`, then the rest."""
    store = Store.scratch(spark)
    files = classify_files(
        filter_by_interface(read_landed_xml(spark, data_dir), INTERFACE)
    )
    is_before_cutoff = F.col("parsing_date") < first_load_before
    for run_id, batch_filter in (("1", is_before_cutoff), ("2", ~is_before_cutoff)):
        convert_files(store, files.filter(batch_filter), run_id=run_id)
        load_interface(store, INTERFACE, run_id=run_id)
        apply_location_files(store, run_id)
    unit_columns = ["temperature_uom", "linear_uom", "weight_uom"]
    output_columns = [
        *SITE_KEY,
        "location_id",
        *unit_columns,
        "room_id",
        "total_pp",
        "used_pp",
        "wms_create_dt",
    ]
    return store.read(LOCATION_MASTER).select(
        *output_columns, F.col("run_id").cast("int").alias("refresh_no")
    )
