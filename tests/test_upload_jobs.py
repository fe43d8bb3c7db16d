"""Tests for how upload jobs use the store: routing, reruns, output files and failure handling."""

import gzip
import json
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from rimelake.plans.job_log import JOB_LOG
from rimelake.plans.uploads.commitments import (
    COMMITMENTS,
    PROCESSED_WORKBOOKS,
    load_workbooks,
)
from rimelake.plans.uploads.flash import (
    FLASH_TABLE,
    PROCESSED_REPORTS,
    consolidate_reports,
    load_flash_table,
)
from rimelake.plans.uploads.routing import (
    FLASH_AREA,
    route_uploads,
    read_routed_content,
    get_skipped_uploads,
)
from rimelake.sources.schemas import LANDED_FILES
from tests.support.odd_files import NOON, make_landed_file, make_workbook
from tests.support.tables import collect_sorted_values

RUN_DAY = NOON.date()


def create_uploads_df(spark, *files):
    return spark.createDataFrame(list(files), LANDED_FILES)


def make_flash_report(site, num_records=1):
    csv_text = "report_date,receipt_date\n" + "20231105,2023-11-04\n" * num_records
    return make_landed_file(f"Flash_EU/20231105_F_IN_{site}.csv", csv_text)


def test_routing_is_idempotent_and_content_is_readable_by_target_path(spark, store):
    binary_file = make_landed_file("Flash_EU/20231105_F_INV_F1.csv", bytes(range(256)))
    route_uploads(
        store,
        create_uploads_df(
            spark, binary_file, make_landed_file("Flash_EU/notes.txt", "x")
        ),
        FLASH_AREA,
    )
    route_uploads(
        store,
        create_uploads_df(spark, binary_file, make_flash_report("F2")),
        FLASH_AREA,
    )

    assert store.read(FLASH_AREA.table).count() == 3
    target_path = "Flash_EU/Raw_files/F1/2023/11/05/INV/20231105_F_INV_F1.csv"
    assert read_routed_content(store, FLASH_AREA, target_path) == bytes(range(256))
    assert read_routed_content(store, FLASH_AREA, binary_file["path"]) is None
    assert collect_sorted_values(get_skipped_uploads(store, FLASH_AREA), "path") == [
        "Flash_EU/notes.txt"
    ]


def test_reports_respect_max_records_per_json_file_and_load_once(
    spark, store, tmp_path
):
    uploads_df = create_uploads_df(
        spark,
        make_flash_report("F1", 100_001),
        make_landed_file("Flash_EU/20231105_F_IN_F2.csv", ""),
    )
    for _ in range(2):
        consolidate_reports(store, uploads_df, RUN_DAY)
        load_flash_table(store, RUN_DAY)
    load_flash_table(store, RUN_DAY + timedelta(1))

    output_paths = tmp_path.glob(
        "store/flash_json/*/year=2023/month=11/day=06/*.json.gz"
    )
    lines_per_file = sorted(
        (gzip.decompress(path.read_bytes()).splitlines() for path in output_paths),
        key=len,
    )
    assert [len(lines) for lines in lines_per_file] == [1, 100_000]
    record = json.loads(lines_per_file[0][0])
    assert (record["report_date"], record["receipt_date"]) == (
        "2023-11-05",
        "2023-11-04 00:00:00",
    )
    assert collect_sorted_values(store.read(PROCESSED_REPORTS), "status") == [
        "empty",
        "read",
    ]
    assert store.read(FLASH_TABLE).count() == 100_001


def test_failed_flash_load_is_logged_and_leaves_table_unchanged(spark, store, tmp_path):
    consolidate_reports(
        store, create_uploads_df(spark, make_flash_report("F1")), RUN_DAY
    )
    (partition_dir,) = tmp_path.glob("store/flash_json/*/*/*/day=06")
    # Simulate a file truncated mid-record.
    (partition_dir / "damaged.json.gz").write_bytes(gzip.compress(b'{"report_date": '))

    with pytest.raises(Py4JJavaError):
        load_flash_table(store, RUN_DAY)
    assert store.read(FLASH_TABLE).count() == 0
    assert collect_sorted_values(
        store.read(JOB_LOG).filter("result = 'ERROR'"), "proc_name"
    ) == ["FLASH_LOAD"]


def test_workbooks_are_loaded_newest_first_and_only_once(spark, store):
    def make_workbook_file(name, age_days, content=None):
        path = f"fixed_commitments/May 2023-01-{name}.xlsx"
        return make_landed_file(
            path,
            content or make_workbook({5: ["Contract"], 6: [name]}),
            NOON - timedelta(age_days),
        )

    uploads_df = create_uploads_df(
        spark,
        make_workbook_file("oldest", 3),
        make_workbook_file("old", 2),
        make_workbook_file("new", 1),
        make_workbook_file("broken", 0, b"no workbook"),
    )
    for expected in ([], ["new"]):
        load_workbooks(store, uploads_df, newest_only=True)
        assert collect_sorted_values(store.read(COMMITMENTS), "contract") == expected
    for run_id in ("rest", "nothing left"):
        load_workbooks(store, uploads_df, run_id=run_id)
        assert collect_sorted_values(store.read(COMMITMENTS), "contract") == [
            "new",
            "old",
            "oldest",
        ]

    (reason,) = collect_sorted_values(
        store.read(PROCESSED_WORKBOOKS).filter("status = 'unreadable'"), "reason"
    )
    assert "not a zip file" in reason
    assert "No workbook is pending" in collect_sorted_values(
        store.read(JOB_LOG).filter("run_id = 'nothing left'"), "message"
    )
