"""Tests that streaming results are independent of batching, input order, restarts and replays."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rimelake.plain_sql import load_sql
from rimelake.plans.job_log import JOB_LOG
from rimelake.plans.programs.accounts import (
    COMMITMENT_FIELDS,
    get_current_programs,
    get_stored_programs,
)
from rimelake.plans.programs.events import QUARANTINE
from rimelake.plans.programs.landing import FORWARDED_MESSAGES, LANDED_PAYLOADS
from rimelake.plans.programs.upserts import PROGRAM_DOCUMENTS, PROGRAM_ROWS
from rimelake.plans.wms import backlog
from rimelake.plans.wms.conversion import SILVER
from rimelake.sources.tables import Inputs
from rimelake.streaming import intake, locations, movements, programs, runner
from tests.support import plain_programs, plain_uploads, plain_xml
from tests.support.odd_files import NOON, make_xml_file
from tests.support.tables import (
    assert_same_rows,
    read_table,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_table,
)


@pytest.fixture
def in_pieces(spark, store, odd_dir, tmp_path, monkeypatch):
    """Stream a table in random order as three micro-batches, injecting a failure so Spark replays one."""

    def run_stream(table, start_stream, *args):
        rows = read_table(odd_dir, table)
        random.Random(1).shuffle(rows)
        for part in range(3):
            write_table(tmp_path, table, rows[part::3], part=f"part{part}")
        source_df = Inputs(spark, str(tmp_path)).stream(table, files_per_batch=1)
        batch_ids = []
        original_apply_batch = runner.apply_batch

        def apply_batch_and_fail_once(*batch_args):
            original_apply_batch(*batch_args)
            batch_ids.append(batch_args[4])
            if batch_ids == [0, 1]:
                raise ConnectionError("stopped before Spark noted the batch as done")

        monkeypatch.setattr(runner, "apply_batch", apply_batch_and_fail_once)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            start_stream(store, source_df, *args)
        start_stream(store, source_df, *args)
        assert batch_ids == [0, 1, 1, 2]

    return run_stream


def test_movements(in_pieces, store, odd_dir):
    in_pieces("inventory_consolidated", movements.stream_movements)
    kpis_df = store.read(movements.RUNNING_KPIS).drop("unrounded_out_pallets")
    assert_same_rows(kpis_df, run_sql(odd_dir, load_sql("kpi_movement_stream")))


def test_locations(in_pieces, store, odd_dir):
    in_pieces("location_stg", locations.stream_locations)
    assert_same_rows(
        locations.describe_master(store),
        run_sql(odd_dir, load_sql("location_master_stream")),
    )


def test_xml_files(in_pieces, store, odd_dir):
    in_pieces("xml_files", intake.stream_xml_files)
    assert_same_rows(
        intake.describe_xml_intake(store), plain_xml.xml_intake_stream(odd_dir)
    )


def test_large_xml_batch_is_split_into_bounded_sub_batches(spark, store, odd_dir):
    intake.stream_xml_files(
        store,
        Inputs(spark, odd_dir).stream("xml_files"),
        limits={"regular": 20, "snapshot": 5},
    )
    assert_same_rows(
        intake.describe_xml_intake(store), plain_xml.xml_intake_stream(odd_dir)
    )
    assert store.read(JOB_LOG).filter("metric = 'Parsed'").count() == 3


def test_small_snapshot_files_are_processed_in_one_sub_batch(spark, store, tmp_path):
    num_files = 12 * spark.sparkContext.defaultParallelism
    write_table(
        tmp_path,
        "xml_files",
        [
            make_xml_file("SNAPSHOT", f"s{n}.xml", "<snapshot/>")
            for n in range(num_files)
        ],
    )
    intake.stream_xml_files(store, Inputs(spark, str(tmp_path)).stream("xml_files"))
    assert collect_sorted_values(
        store.read(JOB_LOG).filter("metric = 'Parsed'"), "rows_affected"
    ) == [num_files]


def test_sub_batches_are_assigned_oldest_first_by_file_and_byte_limits(
    many_partitions, tmp_path
):
    sizes = [0, 1, 1, 1, 60, 40, 350, 1, 1, 1]
    files = [
        make_xml_file("VENDOR", f"{9 - n}.xml", "x" * size, NOON + timedelta(n))
        for n, size in enumerate(sizes)
    ]
    write_table(tmp_path, "xml_files", files[::-1])
    files_df = Inputs(many_partitions, str(tmp_path)).table("xml_files")
    batch_by_path = dict(
        collect_sorted_values(
            backlog.assign_batches_by_size(files_df, max_files=4, max_bytes=100),
            "path",
            "round_no",
        )
    )
    assert [batch_by_path[file["path"]] for file in files] == [
        1,
        1,
        1,
        1,
        2,
        2,
        3,
        6,
        6,
        7,
    ]


def test_restart_between_sub_batches_processes_each_file_exactly_once(
    spark, store, tmp_path, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    files = [
        make_xml_file("VENDOR", f"v{n}.xml", "<empty/>") for n in range(2 * num_cores)
    ]
    write_table(tmp_path, "xml_files", files)
    source_df = Inputs(spark, str(tmp_path)).stream("xml_files")
    original_convert_files = intake.convert_files

    def convert_files_and_fail(*args, **kwargs):
        original_convert_files(*args, **kwargs)
        raise ConnectionError("stopped after a round")

    monkeypatch.setattr(backlog, "BYTES_PER_CORE", len("<empty/>"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after"
    ):
        patch.setattr(intake, "convert_files", convert_files_and_fail)
        intake.stream_xml_files(store, source_df)
    assert store.read(SILVER).count() == num_cores
    intake.stream_xml_files(store, source_df)
    assert collect_sorted_values(store.read(SILVER), "path") == sorted(
        file["path"] for file in files
    )


def test_flash_uploads(in_pieces, store, odd_dir):
    in_pieces("upload_files", intake.stream_flash_uploads)
    assert_same_rows(
        intake.describe_flash_intake(store), plain_uploads.flash_intake_stream(odd_dir)
    )


@pytest.mark.parametrize(
    "consumer, table, plain_version",
    [
        ("landing", LANDED_PAYLOADS, plain_programs.program_event_landing),
        ("queue", FORWARDED_MESSAGES, plain_programs.program_queue_messages),
        ("replace", PROGRAM_ROWS, plain_programs.program_replace_upsert),
    ],
)
def test_program_consumers(in_pieces, store, odd_dir, consumer, table, plain_version):
    in_pieces("program_events", programs.stream_program_events, consumer)
    actual_df = (
        table.read(store.snapshot()) if table is PROGRAM_ROWS else store.read(table)
    )
    expected = [
        {name: row[name] for name in actual_df.columns if name in row}
        for row in plain_version(odd_dir)
    ]
    assert_same_rows(actual_df.select(*expected[0]), expected)


def test_program_patches(in_pieces, spark, store, odd_dir):
    in_pieces("program_events", programs.stream_program_events, "patch")
    assert_same_rows(
        programs.describe_documents(store), plain_programs.program_patch_upsert(odd_dir)
    )
    assert_same_rows(
        store.read(QUARANTINE).drop("rejected_by"),
        plain_programs.program_event_quarantine(odd_dir),
    )
    documents_df = PROGRAM_DOCUMENTS.read(store.snapshot())
    p3_df = documents_df.filter("agreement_program_id__c = 'P3'")
    assert collect_sorted_values(p3_df, "fields.rates_payload__c.text") == [
        '{"not":["A","List"]}'
    ]
    expected_df = get_current_programs(
        Inputs(spark, odd_dir).table("program_events"), COMMITMENT_FIELDS
    )
    assert_same_rows(
        get_stored_programs(documents_df, COMMITMENT_FIELDS), collect_rows(expected_df)
    )


def land_file(root, folder, name):
    path = root / "landing" / make_xml_file(folder, name, "")["path"]
    path.parent.mkdir(parents=True, exist_ok=True)
    (root / name).write_text("<empty/>")
    (root / name).rename(path)


def test_polling_stream_picks_up_new_files(spark, store, tmp_path):
    land_file(tmp_path, "ITEMINFO", "first.xml")
    query = intake.stream_xml_files(
        store, intake.xml_landing_stream(spark, f"{tmp_path}/landing"), poll_seconds=1
    )
    try:
        query.processAllAvailable()
        land_file(tmp_path, "SNAPSHOT", "second.xml")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_values(store.read(SILVER), "filename") == ["first", "second"]


def test_micro_batch_respects_snapshot_file_limit(spark, store, tmp_path):
    for n in range(3):
        land_file(tmp_path, "SNAPSHOT", f"s{n}.xml")
        land_file(tmp_path, "VENDOR", f"v{n}.xml")
    land_file(tmp_path, "VENDOR/Processed/a/b/c/d/SNAPSHOT", "only looks like one.xml")
    source_df = intake.xml_landing_stream(
        spark, f"{tmp_path}/landing", {"regular": 100, "snapshot": 2}
    )
    intake.stream_xml_files(store, source_df)

    batches = collect_sorted_values(
        store.read(JOB_LOG).filter("metric = 'Parsed'"), "run_id", "rows_affected"
    )
    assert [parsed_count for _, parsed_count in batches] == [6, 1]
    assert len(set(collect_sorted_values(store.read(SILVER), "path"))) == 7


def test_rejects_checkpoint_from_different_query(spark, store):
    runner.apply_batch(
        store, "feed", lambda job, batch_df: None, spark.range(1), 0, "first query"
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        runner.apply_batch(
            store,
            "feed",
            lambda job, batch_df: None,
            spark.range(1),
            0,
            "another query",
        )
