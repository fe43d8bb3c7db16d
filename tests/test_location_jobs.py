from datetime import datetime

from rimelake.plans.job_log import JOB_LOG
from rimelake.plans.locations.master import (
    LOCATION_MASTER,
    LOCATION_STAGING,
    refresh_master,
)
from rimelake.sources.schemas import STAGED_LOCATIONS
from tests.support.tables import collect_sorted_values


def create_deliveries_df(spark, *rows):
    columns = [
        "source_system_code",
        "facility_id",
        "parsing_date",
        "create_date",
        "location_id",
    ]
    records = [
        (*site, parsing_date, datetime(2023, 11, day), location_id)
        for site, parsing_date, day, location_id in rows
    ]
    return spark.createDataFrame(
        [dict(zip(columns, row)) for row in records], STAGED_LOCATIONS
    )


def test_refresh_overwrites_only_sites_with_newer_exports_and_is_idempotent(
    spark, store
):
    # The composite keys of the first two sites would collide if concatenated into a single string.
    newer_site = ("A-B", "C")
    stale_site = ("A", "B-C")
    same_date_site = ("A", "E")
    no_export_site = ("A", "S")
    refresh_master(
        store,
        create_deliveries_df(
            spark,
            *(
                (site, "1", 5, "first")
                for site in (newer_site, stale_site, same_date_site, no_export_site)
            )
        ),
    )
    exports = [
        (newer_site, "2", 7, "second"),
        (stale_site, "2", 4, "second"),
        (same_date_site, "2", 5, "second"),
    ]
    second_batch_df = create_deliveries_df(
        spark, *exports, (newer_site, "2", 6, "day before")
    )
    first_run_folders = set(store.snapshot().folders(LOCATION_MASTER))
    refresh_master(store, second_batch_df, "second")
    second_run_folders = [
        store.snapshot().folders(table) for table in (LOCATION_MASTER, LOCATION_STAGING)
    ]
    assert (
        store.snapshot()
        .read(LOCATION_MASTER, set(second_run_folders[0]) - first_run_folders)
        .count()
        == 1
    )
    refresh_master(store, second_batch_df)

    master_rows = collect_sorted_values(
        store.read(LOCATION_MASTER), "facility_id", "location_id"
    )
    assert master_rows == [
        ("B-C", "first"),
        ("C", "second"),
        ("E", "first"),
        ("S", "first"),
    ]
    assert [
        store.snapshot().folders(table) for table in (LOCATION_MASTER, LOCATION_STAGING)
    ] == second_run_folders
    assert store.read(LOCATION_STAGING).count() == 5
    log_df = store.read(JOB_LOG).filter(
        "run_id = 'second' AND db_object_affected = 'location_master'"
    )
    assert collect_sorted_values(log_df, "operation", "rows_affected") == [
        ("D", 1),
        ("I", 1),
    ]
