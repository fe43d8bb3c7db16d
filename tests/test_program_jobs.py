"""Tests for how program event batch jobs read from and write to the store."""

import json
from datetime import timedelta

import pytest

from rimelake.plans.job_log import JOB_LOG, logged_job
from rimelake.plans.programs.events import QUARANTINE, quarantine_events
from rimelake.plans.programs.flat_load import (
    unpivot_flat_table,
    get_flat_table,
    load_flat_events,
)
from rimelake.plans.programs.landing import LANDED_PAYLOADS, land_events
from rimelake.plans.programs.staging import PROGRAM_STAGING, load_program_staging
from rimelake.plans.programs.upserts import (
    PROGRAM_DOCUMENTS,
    PROGRAM_ROWS,
    patch_programs,
    replace_programs,
)
from rimelake.sources.schemas import INPUT_SCHEMAS
from tests.support.odd_files import NOON, body, make_events
from tests.support.tables import collect_rows, collect_sorted_values


def create_messages_df(spark, *bodies):
    return spark.createDataFrame(make_events(*bodies), INPUT_SCHEMAS["program_events"])


def test_staging_load_is_idempotent_and_quarantines_invalid_lines(
    spark, store, tmp_path
):
    with logged_job(store, "LANDING") as job:
        land_events(job, create_messages_df(spark, body("P1"), body("P2")))
    (partition_dir,) = tmp_path.glob(
        "store/program_landing/*/year=2023/month=11/day=06/facility=F1"
    )
    # Simulate corruption: one truncated line and one line with a truncated payload.
    (partition_dir / "damaged.json").write_text(
        '{"message_id": \n{"message_id":8,"payload":{}\n'
    )

    assert load_program_staging(store, [NOON.date() + timedelta(1)]) == 0
    assert load_program_staging(store, [NOON.date()]) == 2
    assert load_program_staging(store, run_id="again") == 0

    staged_df = store.read(PROGRAM_STAGING).filter("au_created_date = au_updated_date")
    assert collect_sorted_values(staged_df, "agreement_program_id__c") == ["P1", "P2"]
    assert collect_sorted_values(store.read(QUARANTINE), "body") == [
        "{",
        '{"message_id": ',
    ]
    assert "No files found" in collect_sorted_values(
        store.read(JOB_LOG).filter("run_id = 'again'"), "message"
    )


def test_invalid_message_is_quarantined_once(spark, store):
    quarantine_events(store, create_messages_df(spark, body(), "ping"))
    quarantine_events(store, create_messages_df(spark, body(), "ping", "{}"))
    assert collect_sorted_values(store.read(QUARANTINE), "message_id", "reason") == [
        (2, "not_json"),
        (3, "no_payload"),
    ]


def test_flat_table_schema_evolution_adds_column_per_key(spark, store):
    edge_case_fields = {
        "detail-type": "t",
        "Größe": 1.5,
        "a`b 'c'": True,
        "Message_ID": "m",
        "": "e",
        "µ": "micro",
        "μ": "mu",
    }
    many_fields = {f"k{i:04d}": i for i in range(1001)}
    bodies = [
        '{"A": {"b": 1}}',
        "{}",
        '{"a": {"B": 2}, "c": ""}',
        json.dumps(edge_case_fields),
        json.dumps(many_fields),
    ]
    load_flat_events(store, create_messages_df(spark, *bodies[:2]))
    load_flat_events(store, create_messages_df(spark, *bodies))

    flat_df = store.read(get_flat_table(store.snapshot()))
    assert {"a.b", "detail-type", "größe", "a`b 'c'", "_message_id", "k1000"} < set(
        flat_df.columns
    )
    assert collect_sorted_values(flat_df, "message_id", "k1000") == [
        (1, None),
        (3, None),
        (4, None),
        (5, "1000"),
    ]
    expected = [(1, "a.b", "1"), (3, "a.b", "2"), (3, "c", "")]
    for message_id, fields in ((4, edge_case_fields), (5, many_fields)):
        expected += [
            (message_id, key.lower(), str(value).lower())
            for key, value in fields.items()
        ]
    assert collect_sorted_values(
        unpivot_flat_table(store), "message_id", "column_name", "value"
    ) == sorted(expected)


def test_landing_partitions_by_facility_and_writes_payloads_as_json_objects(
    spark, store, tmp_path
):
    facilities = ["F.1", "F 1", "F_1", "", "é/..", "x" * 300, "x" * 301]
    with logged_job(store, "LANDING") as job:
        land_events(
            job,
            create_messages_df(
                spark, *(body(Facility_ID__c=facility) for facility in facilities)
            ),
        )

    partition_dirs = tmp_path.glob("store/program_landing/*/*/*/*/facility=*")
    records = [
        json.loads(path.read_bytes())
        for folder in partition_dirs
        for path in folder.glob("part-*.json")
    ]
    assert sorted(record["payload"]["Facility_ID__c"] for record in records) == sorted(
        facilities
    )
    assert len(store.snapshot().folders(LANDED_PAYLOADS)) == 1


@pytest.mark.parametrize(
    "upsert, target",
    [(replace_programs, PROGRAM_ROWS), (patch_programs, PROGRAM_DOCUMENTS)],
)
def test_upsert_writes_only_programs_in_current_batch(spark, store, upsert, target):
    messages_df = create_messages_df(
        spark, *(body(f"P{i % 500}", Payment_Terms__c=str(i)) for i in range(540))
    )
    for batch_filter in ("message_id <= 500", "message_id > 500"):
        with logged_job(store, "UPSERT") as job:
            upsert(job, messages_df.filter(batch_filter))
    snapshot = store.snapshot()
    assert [
        snapshot.read(target.table, [folder]).count()
        for folder in snapshot.folders(target.table)
    ] == [500, 40]

    with store.transaction() as transaction:
        target.compact(transaction)
    before, after = (
        collect_rows(df.sort(df.columns[0]))
        for df in (target.read(snapshot), store.read(target.table))
    )
    assert before == after and len(after) == 500
