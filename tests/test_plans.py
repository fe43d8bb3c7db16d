"""Tests for physical plan properties that determine how jobs scale to large inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from rimelake.plans.kpi.measures import HEADLINE_MEASURES, aggregate_daily_measures
from rimelake.plans.kpi.metrics import compute_metrics
from rimelake.plans.kpi.movements import filter_kpi_movements
from rimelake.plans.kpi.occupancy import compute_pallet_occupancy
from rimelake.plans.programs.events import filter_valid_messages, validate_events
from rimelake.plans.scope import Scope
from rimelake.plans.uploads.flash import (
    clean_records,
    filter_flash_reports,
    parse_reports,
)
from rimelake.plans.wms.backlog import get_next_batch
from rimelake.plans.wms.conversion import select_parsed_records
from rimelake.plans.wms.documents import detail_rows
from rimelake.plans.wms.parsing import parse_files
from rimelake.sources.tables import Inputs


@pytest.fixture
def inputs(many_partitions, sample_dir):
    return Inputs(many_partitions, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def test_scoped_scan_pushes_down_filters_and_prunes_columns(inputs, plan_of):
    scope = Scope.between(date(2023, 11, 1), date(2023, 11, 2), ("PWR", "F101"))
    plan = plan_of(
        compute_pallet_occupancy(inputs.table("inventory_consolidated"), scope)
    )
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    for expected in (
        "EqualTo(ref_type,STORAGE)",
        "(facility_id,F101)",
        "LessThan(actual_rcpt_ship_date",
    ):
        assert expected in pushed_filters
    assert "gross_weight" not in plan


def test_daily_measures_use_three_shuffles(inputs, plan_of):
    plan = plan_of(
        aggregate_daily_measures(
            filter_kpi_movements(inputs.table("inventory_consolidated")),
            HEADLINE_MEASURES,
        )
    )
    assert count_operators(plan, "Exchange") == 3


def test_metrics_use_only_equi_joins(inputs, plan_of):
    plan = plan_of(compute_metrics(inputs, Scope()))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_single_day_metrics_push_down_upper_bound_to_every_fact_scan(inputs, plan_of):
    plan = plan_of(compute_metrics(inputs, Scope.of_days([date(2023, 11, 1)])))
    scans = re.findall(r"Location: .*/(\w+)\.parquet.*\nPushedFilters: (.*)", plan)
    expected_tables = [
        "document_dtl",
        "document_hdr",
        *["inventory_consolidated"] * 2,
        "inventory_transaction",
    ]
    assert sorted(table for table, _ in scans) == expected_tables
    assert all(
        re.search(r"LessThan(OrEqual)?\(\w*(internal_id|_date),", filters)
        for _, filters in scans
    )


def test_batch_selection_does_not_read_file_content(inputs):
    unreadable_df = inputs.table("xml_files").withColumn(
        "content", F.raise_error("the content was read")
    )
    assert get_next_batch(unreadable_df, {"regular": 100, "snapshot": 5}).count() == 105


def test_documents_are_parsed_once_and_flattened_without_shuffle(inputs, plan_of):
    plan = plan_of(
        detail_rows(select_parsed_records(parse_files(inputs.table("xml_files"))))
    )
    assert (
        count_operators(plan, "MapInArrow"),
        plan.count("from_json("),
        count_operators(plan, "Exchange"),
    ) == (1, 1, 0)


def test_reports_and_events_are_parsed_once_in_jvm(inputs, plan_of):
    reports_plan = plan_of(
        clean_records(parse_reports(filter_flash_reports(inputs.table("upload_files"))))
    )
    events_plan = plan_of(
        filter_valid_messages(validate_events(inputs.table("program_events")))
    )
    assert (
        reports_plan.count("ISO-8859-1")
        == events_plan.count("concat(CASE WHEN RLIKE(body")
        == 1
    )
    assert not re.search("Python|Arrow|Exchange", reports_plan + events_plan)
