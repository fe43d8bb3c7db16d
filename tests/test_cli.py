import json
import os
from pathlib import Path

import pytest

from rimelake.cli import COMMANDS, main
from rimelake.plans.job_log import JOB_LOG
from rimelake.plans.kpi.occupancy import OCCUPANCY
from tests.support.tables import collect_sorted_values


@pytest.fixture
def run(spark, store):
    input_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")

    def run_command(job, *args):
        input_args = ["--input", input_dir] if "--input" in COMMANDS[job][1] else []
        main([job, *args, *input_args, "--store", store.root, "--run-id", job], spark)

    return run_command


def test_date_and_site_options_limit_job_scope(run, store):
    run("occupancy")
    assert store.read(OCCUPANCY).count() == 0
    run(
        "occupancy",
        "--first-day",
        "2023-11-01",
        "--last-day",
        "2023-11-02",
        "--site",
        "PWR",
        "F101",
    )
    stored_rows = collect_sorted_values(
        store.read(OCCUPANCY), "report_date", "facility_id"
    )
    assert {(day.day, facility) for day, facility in stored_rows} == {
        (1, "F101"),
        (2, "F101"),
    }


def test_all_jobs_run_against_shared_store(run, store, tmp_path):
    (tmp_path / "delivery.csv").write_text("a,b\n1,x\n")
    first_day_args = ["--first-day", "2023-11-01"]
    run_date_args = ["--run-date", "2023-11-02"]
    args_by_job = {
        "stage": ["DOCUMENT", *run_date_args],
        "daily-load": ["--all-days", *run_date_args],
        "csv": [str(tmp_path / "delivery.csv"), "delivery"],
        "word-count": [str(tmp_path / "delivery.csv")],
        "export": [str(tmp_path / "packages"), *first_day_args],
        "housekeeping": ["2023-11-01"],
        "program-stream": ["patch"],
    }
    for job, (_, options) in COMMANDS.items():
        run(
            job,
            *args_by_job.get(job, first_day_args if "--first-day" in options else []),
        )

    assert set(collect_sorted_values(store.read(JOB_LOG), "result")) == {"OK"}
    manifest = json.loads(
        max(tmp_path.glob("store/_manifests/[0-9]*.json")).read_text()
    )
    for table in (
        "customer_report",
        "inventory_consolidated",
        "location_master",
        "flash",
        "program_documents",
    ):
        assert manifest[f"tables/{table}"]
