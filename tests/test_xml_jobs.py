"""Conversion, splitting, staging and consolidation of the XML feeds."""

import gzip
import json
import os
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from rimelake.operators.chunking import RecordSizeLimits
from rimelake.plans.housekeeping import run_store_maintenance
from rimelake.plans.job_log import JOB_LOG
from rimelake.plans.kpi.occupancy import compute_pallet_occupancy
from rimelake.plans.parallel import ParallelStepsError
from rimelake.plans.wms import documents as document_jobs
from rimelake.plans.wms import flatten, staging
from rimelake.plans.wms.backlog import convert_next_batch
from rimelake.plans.wms.completeness import (
    COMPLETENESS_REPORT,
    interface_completeness_report,
)
from rimelake.plans.wms.consolidation import (
    CONSOLIDATED,
    SOURCES,
    inventory_consolidation,
    kpi_from_landed_files,
    update_consolidated,
)
from rimelake.plans.wms.conversion import (
    PROCESSED_FILES,
    SILVER,
    convert_files,
    xml_bronze_to_silver,
    xml_oversize_split,
    xml_unusable_files,
)
from rimelake.plans.wms.daily import run_daily_load
from rimelake.plans.wms.docks import kpi_dock_appointments
from rimelake.plans.wms.interfaces import INTERFACES
from rimelake.plans.wms.parsing import xml_tree_to_json
from rimelake.sources.files import read_folder
from rimelake.sources.schemas import LANDED_FILES, SITE_KEY
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs
from tests.support import plain_xml
from tests.support.odd_files import (
    NOON,
    document_xml,
    document_list_xml,
    xml_element,
    document_line_xml,
    snapshot,
    inventory_xml,
    make_xml_file,
)
from tests.support.plain_values import groups, pick
from tests.support.tables import (
    assert_same_rows,
    read_table,
    collect_rows,
    collect_sorted_values,
    write_table,
)

MEBIBYTE = 1024 * 1024
MONDAY = date(2023, 11, 6)
TUESDAY = date(2023, 11, 7)


def convert(store, *files):
    convert_files(store, store.spark.createDataFrame(list(files), LANDED_FILES))


def is_large(file):
    """Return whether the XML exceeds 1 MiB. Raw size suffices, as test files are either tiny or far above the limit."""
    return len(file["text"].encode()) > MEBIBYTE


def test_conversion_reports_status_and_entry_count_per_file(spark, data_dir):
    def build_expected_row(file):
        outcome = (
            {"entries": len(file["members"]), "was_split": is_large(file)}
            if file["status"] == "Parsed"
            else {}
        )
        metadata = pick(
            file, "path", *SITE_KEY, "filename", "interface", "parsing_date", "status"
        )
        return {**metadata, "entries": None, "was_split": None, **outcome}

    assert_same_rows(
        xml_bronze_to_silver(spark, data_dir),
        map(build_expected_row, plain_xml.files(data_dir)),
    )


def test_oversize_files_are_split_into_ordered_chunks_within_size_limits(
    spark, data_dir
):
    ordered_rows = collect_rows(
        xml_oversize_split(spark, data_dir).orderBy("entry_pos")
    )
    rows_by_path = {key["path"]: group for key, group in groups(ordered_rows, "path")}
    files = [
        file
        for file in plain_xml.get_parsed_files(
            data_dir, *INTERFACES.keys() - {"DOCUMENT"}
        )
        if file["members"]
    ]
    assert rows_by_path.keys() == {file["path"] for file in files} and any(
        map(is_large, files)
    )
    for file in files:
        entries = rows_by_path[file["path"]]
        assert [row["entry_pos"] for row in entries] == list(
            range(1, len(file["members"]) + 1)
        )
        assert [row["chunk_no"] for row in entries] == sorted(
            row["chunk_no"] for row in entries
        )
        chunks = [
            key
            for key, _ in groups(
                entries, "chunk_no", "was_split", "filename_chunk", "chunk_bytes"
            )
        ]
        for chunk_no, chunk in enumerate(chunks, 1):
            name = f"{file['filename']}_{chunk_no}_" if is_large(file) else None
            assert (chunk["chunk_no"], chunk["was_split"], chunk["filename_chunk"]) == (
                chunk_no,
                is_large(file),
                name,
            )
            assert chunk["chunk_bytes"] < MEBIBYTE
        assert not is_large(file) or sum(
            chunk["chunk_bytes"] for chunk in chunks
        ) >= 256_000 * len(chunks)


def test_oversize_documents_are_split_until_chunks_are_below_size_limit(
    spark, data_dir
):
    position_columns = document_jobs.DETAIL_POSITIONS
    rows = collect_rows(
        document_jobs.xml_document_deep_split(spark, data_dir).orderBy(
            *position_columns
        )
    )
    columns = [*position_columns, "hdr_internal_id", "lpn"]
    expected_details = [
        pick(row, *columns) for row in plain_xml.document_detail_refresh(data_dir)
    ]
    assert_same_rows([pick(row, *columns) for row in rows], expected_details)

    oversize_paths = {
        file["path"]
        for file in plain_xml.get_parsed_files(data_dir, "DOCUMENT")
        if is_large(file)
    }
    assert (
        oversize_paths
        and {row["path"] for row in rows if row["was_split"]} == oversize_paths
    )
    for _, chunk_rows in groups(
        [row | {"n": n} for n, row in enumerate(rows)], "path", "filename_chunk"
    ):
        assert chunk_rows[-1]["n"] - chunk_rows[0]["n"] + 1 == len(chunk_rows)
        assert chunk_rows[0]["chunk_bytes"] < MEBIBYTE


@pytest.fixture(scope="module")
def tiny_chunks(spark, odd_dir):
    store = Store.scratch(spark)
    convert_files(
        store,
        Inputs(spark, odd_dir).table("xml_files"),
        RecordSizeLimits(limit=120, target=50),
    )
    return store.read(SILVER)


@pytest.mark.parametrize(
    "interface, flattener, plain_version",
    [
        ("SNAPSHOT", flatten.snapshot_rows, plain_xml.snapshot_inventory_rows),
        ("ADJUSTMENT", flatten.adjustment_rows, plain_xml.adjustment_inventory_rows),
        ("APPOINTMENT", flatten.appointment_rows, plain_xml.appointment_note_rows),
        ("MANUAL_KPI", flatten.occupancy_rows, plain_xml.manual_kpi_occupancy_rows),
        (
            "LOCATION_MASTER",
            flatten.location_rows,
            plain_xml.location_rows_default_units,
        ),
        ("DOCUMENT", document_jobs.header_rows, plain_xml.document_header_refresh),
        ("DOCUMENT", document_jobs.detail_rows, plain_xml.document_detail_refresh),
    ],
)
def test_chunks_flatten_to_the_same_rows_as_whole_files(
    tiny_chunks, odd_dir, interface, flattener, plain_version
):
    records = tiny_chunks.filter(tiny_chunks.interface.endswith(interface))
    assert max(collect_sorted_values(records, "chunk_no")) > 1
    expected = list(plain_version(odd_dir))
    assert_same_rows(flattener(records).select(*expected[0]), expected)


def test_conversion_writes_date_partitioned_gzip_json_and_skips_processed_files(
    store, tmp_path
):
    first_batch = [
        make_xml_file("DOCUMENTS", "a.b.xml", document_list_xml(document_xml(7, ""))),
        make_xml_file("SNAPSHOT", "bad.xml", "<a>"),
    ]
    convert(store, *first_batch)
    convert(store, *first_batch, make_xml_file("YARD", "new.xml", "<a/>"))

    (part_file,) = tmp_path.glob("store/silver/*/*/*/*/*/part-*")
    assert part_file.match("interface=DOCUMENT/year=2023/month=11/day=06/*.json.gz")
    record = json.loads(gzip.decompress(part_file.read_bytes()))
    envelope = [
        "source_system_code",
        "facility_id",
        "filename",
        "filename_chunk",
        "parsing_date",
        "process_status",
    ]
    assert [record[name] for name in envelope] == [
        "PWR",
        "F1",
        "a",
        None,
        "20231106",
        "0",
    ]
    (document,) = record["xml_data"]["document_list"]["document"]
    assert document["document_notes"] == {"document_note": [{}]}
    assert document["document_lines"] == {"document_line": [{}]}

    processed_files = {
        row["filename"]: row for row in collect_rows(store.read(PROCESSED_FILES))
    }
    statuses = {name: row["status"] for name, row in processed_files.items()}
    assert statuses == {
        "a": "Parsed",
        "bad": "Parsing_error",
        "new": "Unknown_filetype",
    }
    assert store.read(PROCESSED_FILES).count() == 3
    assert (
        "no element found" in processed_files["bad"]["reason"]
        and processed_files["bad"]["content"] == b"<a>"
    )


def compact_json_size(tree):
    return len(json.dumps(tree, ensure_ascii=False, separators=(",", ":")).encode())


def read_written_trees(base_dir, filename):
    """Return a file's XML trees in chunk order and whether it was split, reading the silver files without Spark."""
    lines = (
        line
        for path in base_dir.glob("store/silver/**/part-*")
        for line in gzip.open(path)
    )
    records = sorted(
        (r for r in map(json.loads, lines) if r["filename"] == filename),
        key=lambda r: r["chunk_no"],
    )
    chunk_names = [record["filename_chunk"] for record in records]
    assert chunk_names in (
        [None],
        [f"{filename}_{chunk_no}_" for chunk_no in range(1, len(records) + 1)],
    )
    return [record["xml_data"] for record in records], chunk_names != [None]


def test_file_is_split_at_size_limit_but_not_one_byte_below(store, tmp_path):
    def make_file_with_json_size(size):
        lpns = ["é" * 5000] * 100
        base_size = compact_json_size(
            {
                "snapshot": {
                    "inventory_list": {
                        "inventory": [{"lpn": lpn} for lpn in [*lpns, ""]]
                    }
                }
            }
        )
        entries = (
            xml_element("inventory", lpn=lpn)
            for lpn in [*lpns, "x" * (size - base_size)]
        )
        return make_xml_file(
            "SNAPSHOT",
            f"{size}.xml",
            xml_element("snapshot", inventory_list="".join(entries)),
        )

    convert(
        store,
        make_file_with_json_size(MEBIBYTE - 1),
        make_file_with_json_size(MEBIBYTE),
    )
    (unsplit_tree,), was_split = read_written_trees(tmp_path, str(MEBIBYTE - 1))
    assert compact_json_size(unsplit_tree) == MEBIBYTE - 1 and not was_split
    chunks, was_split = read_written_trees(tmp_path, str(MEBIBYTE))
    assert was_split and [
        round(compact_json_size(chunk) / 512_000, 1) for chunk in chunks
    ] == [1, 1]


def test_fields_outside_split_list_are_copied_to_every_chunk_regardless_of_size(
    store, tmp_path
):
    adjustment = xml_element(
        "inventory_adjustment",
        xml_element("in", inventory_xml(4000)),
        internal_id=5,
        out=inventory_xml(13_000),
    )
    oversize_notes = xml_element(
        "document_notes", xml_element("document_note", note_text="n" * MEBIBYTE)
    )
    documents = document_list_xml(
        document_xml(
            1,
            document_line_xml(1, inventory_xml(2))
            + document_line_xml(2, inventory_xml(1)),
            extra=oversize_notes,
        ),
        document_xml(2, document_line_xml(1, inventory_xml(3))),
    )
    convert(
        store,
        make_xml_file("ADJUSTMENT", "adjustment.xml", adjustment),
        make_xml_file("DOCUMENT", "wordy.xml", documents),
    )

    trees, _ = read_written_trees(tmp_path, "adjustment")
    chunks = [tree["inventory_adjustment"] for tree in trees]
    assert len(chunks) > 1 and all(
        256_000 <= compact_json_size(tree) < MEBIBYTE for tree in trees
    )
    assert all(
        len(chunk["out"]["inventory"]) == 13_000 and chunk["internal_id"] == "5"
        for chunk in chunks
    )
    assert [
        int(entry["units"]) for chunk in chunks for entry in chunk["in"]["inventory"]
    ] == list(range(4000))

    line_summaries = [
        (
            document["internal_id"],
            line["line_number"],
            len(line["line_dtls"]["inventory"]),
            compact_json_size(tree) < MEBIBYTE,
        )
        for tree in read_written_trees(tmp_path, "wordy")[0]
        for document in tree["document_list"]["document"]
        for line in document["document_lines"]["document_line"]
    ]
    assert line_summaries == [
        ("1", "1", 1, False),
        ("1", "1", 1, False),
        ("1", "2", 1, False),
        ("2", "1", 3, True),
    ]


def test_deeply_nested_and_very_long_files_parse_consistently_across_jobs(
    spark, tmp_path
):
    def make_nested_xml(depth):
        return "<note>" * depth + "leaf" + "</note>" * depth

    def make_nested_file(depth):
        entries = inventory_xml(2) + xml_element(
            "inventory", make_nested_xml(depth), lpn="deep"
        )
        return make_xml_file(
            "SNAPSHOT",
            f"{depth}.xml",
            xml_element("snapshot", make_nested_xml(depth), inventory_list=entries),
        )

    appointment = xml_element(
        "appointment", appointment_notes=xml_element("note", note_text="n" * 21_000_000)
    )
    long_file = make_xml_file(
        "APPOINTMENT",
        "long.xml",
        xml_element("appointment_list", appointment, "<appointment/>"),
    )
    write_table(
        tmp_path,
        "xml_files",
        [make_nested_file(999), make_nested_file(50_000), long_file],
    )
    input_dir = str(tmp_path)

    outcomes = collect_sorted_values(
        xml_bronze_to_silver(spark, input_dir),
        "filename",
        "status",
        "entries",
        "was_split",
    )
    assert outcomes == [
        ("50000", "Parsed", 3, True),
        ("999", "Parsed", 3, False),
        ("long", "Parsed", 2, True),
    ]
    assert collect_sorted_values(
        flatten.snapshot_inventory_rows(spark, input_dir), "lpn"
    ) == sorted(["0000", "0001", "deep"] * 2)
    note_lengths = flatten.appointment_note_rows(spark, input_dir).selectExpr(
        "length(note_text) AS length"
    )
    assert collect_sorted_values(note_lengths, "length") == [21_000_000, None]
    assert collect_sorted_values(
        interface_completeness_report(spark, input_dir), "n_files"
    ) == [3]
    assert xml_unusable_files(spark, input_dir).isEmpty()
    json_paths = collect_sorted_values(
        xml_tree_to_json(spark, input_dir).filter("value = 'leaf'"), "json_path"
    )
    assert len(json_paths) == 4 and "snapshot" + ".note[0]" * 50_000 in json_paths


def test_backlog_is_processed_oldest_first_in_bounded_batches(spark, store, tmp_path):
    newest_first = [
        ("ITEMINFO", "new é+%20"),
        ("SNAPSHOT", "s2"),
        ("SNAPSHOT", "s1"),
        ("VENDOR", "old"),
    ]
    for age_seconds, (folder, name) in enumerate(newest_first):
        path = (
            tmp_path / "landing zone" / make_xml_file(folder, f"{name}.xml", "")["path"]
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("<a/>")
        os.utime(path, (0, NOON.replace(tzinfo=timezone.utc).timestamp() - age_seconds))
    files = read_folder(spark, str(tmp_path / "landing zone"))
    batch_limits = {"regular": 1, "snapshot": 1}
    assert max(collect_sorted_values(files, "modified_at")) == NOON

    assert convert_next_batch(store, files, batch_limits)
    assert collect_sorted_values(store.read(SILVER), "filename") == ["old", "s1"]
    assert convert_next_batch(store, files, batch_limits)
    assert not convert_next_batch(store, files, batch_limits)
    assert collect_sorted_values(store.read(SILVER), "filename") == [
        "new é+%20",
        "old",
        "s1",
        "s2",
    ]


def test_conversion_records_status_for_landed_files_skipped_by_spark(
    spark, store, tmp_path
):
    for name, content in {
        "good.xml": "<a/>",
        "empty.xml": "",
        "_odd.xml": "<a/>",
        ".uploading.xml": "<a",
    }.items():
        path = tmp_path / "landing" / make_xml_file("VENDOR", name, "")["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    convert_files(store, read_folder(spark, str(tmp_path / "landing")))
    statuses = collect_sorted_values(store.read(PROCESSED_FILES), "filename", "status")
    assert statuses == [
        ("_odd", "Parsing_error"),
        ("empty", "Parsing_error"),
        ("good", "Parsed"),
    ]


def test_staging_loads_each_file_exactly_once(spark, data_dir):
    rows = collect_rows(staging.silver_to_staging_load(spark, data_dir))
    assert all(row.pop("records") >= row["n_files"] for row in rows)
    assert_same_rows(rows, plain_xml.staged_files(data_dir))


def test_interrupted_staging_load_resumes_without_duplicates(
    store, tmp_path, monkeypatch
):
    out_of_window_file = make_xml_file("SNAPSHOT", "b.xml", "<a/>", NOON + timedelta(5))
    convert(
        store,
        make_xml_file("SNAPSHOT", "a.xml", snapshot(inventory_xml())),
        out_of_window_file,
    )
    (partition_dir,) = tmp_path.glob("store/silver/*/*/*/*/day=06")
    (partition_dir / "notes.txt").write_text("not a record")

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(staging, "mark_loaded", lambda *_: 1 / 0)
        staging.load_interface(store, "SNAPSHOT", staging.lookback_days(MONDAY))
    assert collect_sorted_values(staging.get_file_states(store), "state") == [
        "in_progress",
        "pending",
    ]
    assert (
        staging.read_staged_records(store).count()
        == store.read(staging.LOAD_STATUS).count()
        == 0
    )

    for _ in range(2):
        staging.load_interface(
            store, "SNAPSHOT", staging.lookback_days(MONDAY + timedelta(3))
        )
    assert collect_sorted_values(staging.get_file_states(store), "state") == [
        "loaded",
        "pending",
    ]
    assert collect_sorted_values(staging.read_staged_records(store), "filename") == [
        "a"
    ]
    (status,) = collect_rows(store.read(staging.LOAD_STATUS))
    assert (status["load_date"], status["table_name"], status["files_processed"]) == (
        MONDAY,
        "SNAPSHOT",
        1,
    )
    assert status["exec_start"] < status["exec_end"]


def test_daily_load_isolates_failures_and_resumes_unfinished_steps(store, monkeypatch):
    location_files = [
        make_xml_file(
            "LOCATIONINFO",
            f"{name}.xml",
            "<location_master/>",
            NOON + timedelta(hours=hour),
            site,
        )
        for name, hour, site in [
            ("old", 0, "PWR/F1"),
            ("new", 1, "PWR/F1"),
            ("only", 0, "KTX/F1"),
        ]
    ]
    convert(
        store,
        make_xml_file(
            "DOCUMENT",
            "d.xml",
            document_list_xml(document_xml(1, document_line_xml(1, inventory_xml(2)))),
        ),
        *location_files,
    )

    with monkeypatch.context() as patched, pytest.raises(
        ParallelStepsError
    ) as exc_info:
        patched.setattr(document_jobs, "detail_rows", lambda _: 1 / 0)
        run_daily_load(store, report_days=[MONDAY], run_id="first")
    assert list(exc_info.value.errors) == ["DOCUMENT"]
    assert document_jobs.is_refreshing(store, document_jobs.DOCUMENT_DETAILS)
    assert collect_sorted_values(
        store.read(JOB_LOG).filter("result = 'ERROR'"), "proc_name"
    ) == ["DOCUMENT_DETAILS"]
    assert collect_sorted_values(
        store.read(staging.staging_table("LOCATION_MASTER")), "filename"
    ) == ["new", "only"]
    expected_report = [(MONDAY, "DOCUMENT: 1, LOCATION_MASTER: 3", "CHECK")]
    assert (
        collect_sorted_values(
            store.read(COMPLETENESS_REPORT), "report_day", "file_counts", "status"
        )
        == expected_report
    )

    run_daily_load(store, report_days=[MONDAY], run_id="second")
    rerun_steps = set(
        collect_sorted_values(
            store.read(JOB_LOG).filter("run_id = 'second'"), "proc_name"
        )
    )
    assert rerun_steps == {"DOCUMENT_DETAILS", "INTERFACE_COMPLETENESS"}
    assert not document_jobs.is_refreshing(store, document_jobs.DOCUMENT_DETAILS)
    assert (
        store.read(document_jobs.DOCUMENT_DETAILS).count()
        == store.read(staging.LOAD_STATUS).count()
        == 2
    )
    assert (
        collect_sorted_values(
            store.read(COMPLETENESS_REPORT), "report_day", "file_counts", "status"
        )
        == expected_report
    )


def test_incremental_document_refresh_matches_full_rebuild(store):
    details_table = document_jobs.DOCUMENT_DETAILS
    for number in (1, 2):
        convert(
            store,
            make_xml_file(
                "DOCUMENT",
                f"{number}.xml",
                document_list_xml(
                    document_xml(number, document_line_xml(1, inventory_xml(number)))
                ),
            ),
        )
        staging.load_interface(store, "DOCUMENT")
        document_jobs.refresh_details(store, str(number), only_new=True)
    incremental_rows = collect_rows(store.read(details_table))

    store.compact(staging.staging_table("DOCUMENT"))
    document_jobs.refresh_details(store, "3", only_new=True)

    assert_same_rows(store.read(details_table), incremental_rows)
    insert_logs = store.read(JOB_LOG).filter("db_object_affected = 'document_details'")
    assert collect_sorted_values(insert_logs, "run_id", "rows_affected") == [
        ("1", 1),
        ("2", 2),
        ("3", 3),
    ]


@pytest.fixture
def resent_files(tmp_path):
    resent_at = NOON + timedelta(days=1)
    weight_template = '<gross_weight uom="KG">{}</gross_weight>'
    item_template = xml_element(
        "iteminfo", weight_template, customer_id="C1", item_id="I1", storage_type="F"
    )
    stock_snapshot = snapshot(
        inventory_xml(lpn="A", units=10)
        + inventory_xml(lpn="A", units=30)
        + inventory_xml(lpn="B", units="n/a", item_id="I2")
    )
    orders = [
        document_xml(
            number, document_line_xml(1, inventory_xml(lpn=f"O{number}", units=number))
        )
        for number in (1, 2)
    ]
    loss_adjustment = xml_element(
        "inventory_adjustment", internal_id=9, out=inventory_xml(lpn="X", units=-1)
    )
    files = [
        make_xml_file(
            "ITEMINFO", "old.xml", xml_element("iteminfo_list", item_template.format(9))
        ),
        make_xml_file(
            "ITEMINFO",
            "new.xml",
            xml_element("iteminfo_list", item_template.format(0.5)),
            resent_at,
        ),
        make_xml_file("SNAPSHOT", "stock.xml", stock_snapshot),
        make_xml_file("SNAPSHOT", "stock_again.xml", stock_snapshot, resent_at),
        make_xml_file(
            "SNAPSHOT", "more_stock.xml", snapshot(inventory_xml(lpn="C", units=2))
        ),
        make_xml_file(
            "DOCUMENT",
            "orders.xml",
            document_list_xml(
                *orders,
                document_xml(3, ""),
                document_xml(4, document_line_xml(1, inventory_xml()), "OPEN"),
            ),
        ),
        make_xml_file(
            "DOCUMENT",
            "cancellation.xml",
            document_list_xml(document_xml(2, "", "CANCELLED")),
            resent_at,
        ),
        make_xml_file("ADJUSTMENT", "loss.xml", loss_adjustment),
    ]
    write_table(tmp_path, "xml_files", files)
    return str(tmp_path)


def test_consolidation_keeps_latest_version_of_each_record(spark, resent_files):
    movements = inventory_consolidation(spark, resent_files)
    columns = [
        "ref_type",
        "lpn",
        "units",
        "gross_weight",
        "lpn_count_calc",
        "kpi_exclude_flag",
        "report_date",
    ]
    assert collect_sorted_values(movements, *columns) == [
        ("ADJUSTMENT OUT", "X", -1, Decimal("-1.1023"), 1, "NO_TIME", MONDAY),
        ("ORDER", "0000", 0, 0, 1, "NOT_COMPLETED", MONDAY),
        ("ORDER", "O1", 1, Decimal("1.1023"), 1, None, MONDAY),
        ("STORAGE", "A", 10, Decimal("11.0230"), 0.5, None, TUESDAY),
        ("STORAGE", "A", 30, Decimal("33.0690"), 0.5, None, TUESDAY),
        ("STORAGE", "B", None, None, 1, "NO_UNITS", TUESDAY),
        ("STORAGE", "C", 2, Decimal("2.2046"), 1, None, MONDAY),
    ]
    assert collect_sorted_values(
        movements.filter("lpn = 'O1'"), "actual_rcpt_ship_date"
    ) == [datetime(2023, 11, 5, 1, 30)]
    occupancy = collect_sorted_values(
        compute_pallet_occupancy(movements),
        "report_date",
        "storage_type",
        "lpn_occupancy_total",
    )
    assert occupancy == [
        (date(2023, 11, 6), "FREEZER", 2),
        (date(2023, 11, 6), "N/A", 1),
    ]


def test_incremental_consolidation_matches_full_run_and_skips_unaffected_partitions(
    spark, store, resent_files, tmp_path
):
    def make_adjustment_file(name, day_offset, entries):
        content = xml_element("inventory_adjustment", internal_id=9, out=entries)
        return make_xml_file("ADJUSTMENT", name, content, NOON + timedelta(day_offset))

    incomplete_file = make_xml_file(
        "SNAPSHOT",
        "bare.xml",
        snapshot(inventory_xml(lpn="", units="n/a", item_id="I9")),
        NOON - timedelta(3),
    )
    files = [
        incomplete_file,
        *read_table(resent_files, "xml_files"),
        make_adjustment_file("withdrawn.xml", 1, ""),
    ]
    stale_file = make_adjustment_file("stale.xml", -1, inventory_xml())
    unaffected_partitions = []
    first_batch = [file for file in files if file["modified_at"] <= NOON]
    for batch in (
        first_batch,
        [stale_file, *(file for file in files if file not in first_batch)],
    ):
        convert(store, *batch)
        staging.load_interfaces(store, SOURCES)
        update_consolidated(store)
        unaffected_partitions += [
            folder
            for folder in store.snapshot().folders(CONSOLIDATED)
            if folder.endswith("2023-11-03")
        ]

    movements = store.read(CONSOLIDATED).drop("subject")
    assert (
        len(unaffected_partitions) == 2
        and unaffected_partitions[0] == unaffected_partitions[1]
    )
    assert collect_sorted_values(
        movements.filter("item_id = 'I9'"), "kpi_exclude_flag"
    ) == ["NO_UNITS"]
    assert movements.filter("ref_type LIKE 'ADJUSTMENT%'").isEmpty()
    write_table(tmp_path / "all", "xml_files", [*files, stale_file])
    assert_same_rows(
        movements, collect_rows(inventory_consolidation(spark, str(tmp_path / "all")))
    )


def test_kpis_are_computed_end_to_end_from_landed_files(spark, resent_files):
    columns = [
        "report_date",
        "customer_id",
        "current_units",
        "current_pallets",
        "out_units",
        "out_total_orders",
    ]
    assert collect_sorted_values(
        kpi_from_landed_files(spark, resent_files), *columns
    ) == [
        (date(2023, 11, 5), "-", 0, 0, 1, 1),
        (date(2023, 11, 5), "C1", 0, 0, 1, 1),
        (MONDAY, "-", 42, 2, 0, 0),
        (MONDAY, "C1", 42, 2, 0, 0),
    ]


def test_every_unusable_file_has_a_reason(spark, data_dir):
    rows = collect_rows(
        xml_unusable_files(spark, data_dir).select("path", "status", "reason")
    )
    assert all(row.pop("reason") for row in rows)
    unusable_files = [
        file for file in plain_xml.files(data_dir) if file["status"] != "Parsed"
    ]
    assert_same_rows(rows, [pick(file, "path", "status") for file in unusable_files])


def test_dock_kpis_count_only_latest_version_of_each_appointment(spark, tmp_path):
    def make_appointment_xml(
        appointment_id,
        load_type,
        arrival="",
        direction="IN",
        scheduled="2023-11-06T08:00:00",
    ):
        fields = {
            "appointment_id": appointment_id,
            "direction": direction,
            "load_type": load_type,
        }
        return xml_element(
            "appointment",
            **fields,
            scheduled_date=scheduled,
            arrival_date=f"2023-11-06T{arrival}",
        )

    initial_appointments = [
        make_appointment_xml(1, "LIVE"),
        make_appointment_xml(2, "LIVE", "08:30:00"),
        make_appointment_xml(3, "RAIL"),
        make_appointment_xml(4, "DROP", scheduled=""),
    ]
    without_id = [make_appointment_xml("", "FLOOR", "07:00:00", "OUT")] * 2
    update = make_appointment_xml(1, "LIVE", "08:30:01")
    files = [
        make_xml_file(
            "APPOINTMENT",
            "first.xml",
            xml_element("appointment_list", *initial_appointments, *without_id),
        ),
        make_xml_file(
            "APPOINTMENT",
            "arrival.xml",
            xml_element("appointment_list", update),
            NOON + timedelta(hours=1),
        ),
    ]
    write_table(tmp_path, "xml_files", files)
    (row,) = collect_rows(kpi_dock_appointments(spark, str(tmp_path)).drop(*SITE_KEY))
    assert {name: value for name, value in row.items() if value} == {
        "report_date": MONDAY,
        "customer_id": "-",
        "in_loads_total": 2,
        "in_no_show_appointments": 1,
        "in_late_appointments": 1,
        "in_loads_live": 2,
        "in_loads_live_late": 1,
        "out_loads_total": 2,
        "out_loads_floor_loaded": 2,
    }


def test_maintenance_expires_only_loaded_partitions_without_triggering_reloads(store):
    files = [
        make_xml_file("SNAPSHOT", "loaded.xml", "<a/>"),
        make_xml_file("ITEMINFO", "pending.xml", "<a/>"),
    ]
    for file in files:
        convert(store, file)
    staging.load_interface(store, "SNAPSHOT")

    run_store_maintenance(store, MONDAY + timedelta(1), min_folders=2)
    assert collect_sorted_values(store.read(SILVER), "filename") == ["pending"]
    assert (
        len(store.unused_folders(SILVER))
        == len(store.snapshot().folders(PROCESSED_FILES))
        == 1
    )

    convert(store, *files)
    staging.load_interfaces(store)
    assert collect_sorted_values(staging.read_staged_records(store), "filename") == [
        "loaded",
        "pending",
    ]
