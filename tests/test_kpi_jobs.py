"""Tests for how KPI jobs update stored tables: scoped loads, reruns, audit columns, restarts and job logging."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from rimelake.functions.dates import head_office_yesterday
from rimelake.plain_sql import load_sql
from rimelake.plans.job_log import JOB_LOG
from rimelake.plans.kpi.estimates import (
    QUANTILES,
    approx_distinct_counts,
    kpi_approx_distinct_counts,
    lead_time_approx_quantiles,
)
from rimelake.plans.kpi.feeds import get_latest_records
from rimelake.plans.kpi.kpi_table import KPI_TABLE
from rimelake.plans.kpi.manual import (
    MEASURE_COLUMN_MAP,
    MANUAL_KPIS,
    PLACEHOLDER_COLUMNS,
    load_manual_kpis,
)
from rimelake.plans.kpi.measures import PICK_MEASURES
from rimelake.plans.kpi.metrics import (
    METRIC_STAGING,
    METRICS,
    build_kpi_table,
    kpi_job_log,
    stage_metrics,
)
from rimelake.plans.kpi.nightly import summarize_run, run_nightly
from rimelake.plans.kpi.occupancy import OCCUPANCY, load_occupancy
from rimelake.plans.kpi.reports import assemble_report, kpi_five_source_report
from rimelake.plans.parallel import ParallelStepsError
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import ACCOUNT_DAY_KEY
from rimelake.sources.tables import Inputs
from tests.support.plain_values import pick
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_table,
)

SATURDAY = date(2023, 11, 4)
SUNDAY = date(2023, 11, 5)
MONDAY = date(2023, 11, 6)
SITE = {"source_system_code": "PWR", "facility_id": "F1"}


def test_scoped_run_matches_subset_of_full_run(spark, store, odd_dir):
    stage_metrics(
        store,
        Inputs(spark, odd_dir),
        Scope.of_days([SATURDAY, MONDAY], site=("PWR", "F1")),
    )
    all_rows = run_sql(odd_dir, load_sql("kpi_metric_staging"))
    expected = [
        row
        for row in all_rows
        if row["report_date"] in (SATURDAY, MONDAY) and pick(row, *SITE) == SITE
    ]
    assert expected
    assert_same_rows(store.read(METRIC_STAGING), expected)


def test_reload_deletes_only_rows_in_scope(spark, store, odd_dir):
    movements_df = Inputs(spark, odd_dir).table("inventory_consolidated")
    load_occupancy(store, movements_df, Scope())
    rows_before = collect_rows(store.read(OCCUPANCY))
    folders_before = set(store.snapshot().folders(OCCUPANCY))

    load_occupancy(
        store,
        movements_df.limit(0),
        Scope.between(SUNDAY, MONDAY, ("PWR", "F1")),
        run_id="reload",
    )

    out_of_scope_rows = [
        row
        for row in rows_before
        if row["report_date"] not in (SUNDAY, MONDAY) or pick(row, *SITE) != SITE
    ]
    assert_same_rows(store.read(OCCUPANCY), out_of_scope_rows)
    assert len(folders_before - set(store.snapshot().folders(OCCUPANCY))) == 2
    log_df = store.read(JOB_LOG).filter("run_id = 'reload' AND operation IS NOT NULL")
    assert collect_sorted_values(log_df, "operation", "rows_affected") == [
        ("D", len(rows_before) - len(out_of_scope_rows)),
        ("I", 0),
    ]


def test_repeated_merge_changes_only_update_audit_columns(spark, store, odd_dir):
    build_kpi_table(store, Inputs(spark, odd_dir), Scope(), "first")
    first_run_df = store.read(KPI_TABLE)
    build_kpi_table(store, Inputs(spark, odd_dir), Scope.of_days([MONDAY]), "second")
    second_run_df = store.read(KPI_TABLE)

    unchanged_columns = [
        name
        for name in first_run_df.columns
        if name not in ("last_update_date", "updated_run")
    ]
    assert set(PICK_MEASURES) < set(unchanged_columns)
    assert collect_sorted_values(
        second_run_df, *unchanged_columns
    ) == collect_sorted_values(first_run_df, *unchanged_columns)
    end_of_first_run = max(collect_sorted_values(first_run_df, "last_update_date"))
    for row in collect_rows(second_run_df):
        assert (row["creator_id"], row["last_updater_id"]) == ("SYSTEM", "SYSTEM")
        is_updated = row["last_update_date"] > end_of_first_run
        assert (
            is_updated
            == (row["updated_run"] == "second")
            == (row["report_date"] == MONDAY)
        )


def test_job_log_records_actual_deleted_and_inserted_row_counts(spark, odd_dir):
    staged_counts = Counter(
        row["metrics_calculated_for"]
        for row in run_sql(odd_dir, load_sql("kpi_metric_staging"))
    )
    expected, table = [], "cust_kpi_new_merge_staging"
    for run_no, deleted_count in [(1, 0), (2, staged_counts.total())]:
        inserts = [
            ("I", metric.label, table, staged_counts[metric.label])
            for metric in METRICS
        ]
        steps = [
            (None, None, None, 0),
            ("D", None, table, deleted_count),
            *inserts,
            (None, None, None, 0),
        ]
        expected += [
            (run_no, n, "PROC_CUSTKPI_SYS_MERGE_STG", "OK", *step)
            for n, step in enumerate(steps, 1)
        ]
    log_df = kpi_job_log(spark, odd_dir).drop("message")
    assert collect_sorted_values(log_df, *log_df.columns) == expected


def test_failed_nightly_run_can_be_restarted(spark, store, odd_dir):
    class InputsWithoutTransactions(Inputs):
        def table(self, name):
            return super().table("absent" if name == "inventory_transaction" else name)

    scope = Scope.between(SUNDAY, MONDAY)
    with pytest.raises(ParallelStepsError, match="absent"):
        run_nightly(store, InputsWithoutTransactions(spark, odd_dir), scope, "night")
    errors_df = store.read(JOB_LOG).filter("result = 'ERROR' AND run_id = 'night'")
    assert collect_sorted_values(errors_df, "proc_name") == [
        "NIGHTLY_KPIS",
        "PROC_CUSTKPI_SYS_MERGE_STG",
    ]

    summary_df = summarize_run(
        store, run_nightly(store, Inputs(spark, odd_dir), scope, "night")
    )
    all_rows = run_sql(odd_dir, load_sql("kpi_nightly_run"))
    assert_same_rows(
        summary_df, [row for row in all_rows if row["report_date"] in scope.days]
    )


def test_manual_load_overwrites_yesterday_by_default(spark, store, tmp_path):
    def stage_and_load(version, days, scope=None):
        measures = {
            name: Decimal(version * 100 + index)
            for index, name in enumerate(MEASURE_COLUMN_MAP)
        }
        rows = [
            {"filename": f"F1_C1_{version}", "report_date": str(day), **measures}
            for day in days
        ]
        write_table(tmp_path, "manual_kpi_stg", rows, part=str(version))
        load_manual_kpis(
            store, Inputs(spark, str(tmp_path)).table("manual_kpi_stg"), scope
        )

    stage_and_load(1, [MONDAY, head_office_yesterday()], Scope())
    stage_and_load(2, [MONDAY, head_office_yesterday()])

    old_row, new_row = collect_rows(store.read(MANUAL_KPIS).orderBy("report_date"))
    assert (old_row["filename"], new_row["filename"]) == ("F1_C1_1", "F1_C1_2")
    assert [new_row[name] for name in MEASURE_COLUMN_MAP.values()] == list(
        range(200, 200 + len(MEASURE_COLUMN_MAP))
    )
    assert [new_row[name] for name in PLACEHOLDER_COLUMNS] == [0] * 51
    assert (
        len(new_row.keys() - {"filename", "au_created_date", *PLACEHOLDER_COLUMNS})
        == 57
    )
    assert new_row["au_created_date"] > old_row["au_created_date"]


def test_report_takes_each_measure_from_highest_priority_source(spark):
    def create_source_df(measures_ddl, *rows):
        keyed_rows = [(MONDAY, "PWR", "F1", *row) for row in rows]
        keys_ddl = "report_date date, source_system_code string, facility_id string, customer_id string"
        return spark.createDataFrame(keyed_rows, f"{keys_ddl}, {measures_ddl}")

    report_df = assemble_report(
        {
            "system": create_source_df(
                "out_units int, out_cut_units int", ("C1", 90, None), ("-", 99, 9)
            ),
            "manual": create_source_df(
                "out_units int, out_cut_units int",
                ("C1", 80, 10),
                ("C2", 1, 0),
                ("C2", 2, None),
            ),
            "lease": create_source_df(
                "current_pallets int", ("C1", 7), ("C3", 5), (None, 4)
            ),
        }
    )
    measure_columns = [
        "out_units",
        "out_cut_units",
        "current_pallets",
        "disputed_figures",
        "fill_rate",
    ]
    assert collect_sorted_values(
        report_df, "customer_id", "sources", *measure_columns
    ) == [
        ("C1", "system, manual, lease", 90, 10, 7, 1, 0.9),
        ("C2", "manual", 3, 0, None, 0, 1.0),
        ("C3", "lease", None, None, 5, 0, None),
    ]


def test_report_combines_all_five_sources_and_prioritizes_system(spark, sample_dir):
    report_df = kpi_five_source_report(spark, sample_dir)
    assert report_df.count() == report_df.select(*ACCOUNT_DAY_KEY).distinct().count()
    source_names = {
        name
        for sources in collect_sorted_values(report_df, "sources")
        for name in sources.split(", ")
    }
    assert source_names == {"system", "manual", "customer_wms", "lease", "auxiliary"}

    out_units_by_key = {
        row[:-1]: row[-1]
        for row in collect_sorted_values(report_df, *ACCOUNT_DAY_KEY, "out_units")
    }
    for row in run_sql(sample_dir, load_sql("kpi_system_daily")):
        expected = None if row["customer_id"] == "-" else row["out_units"]
        assert (
            out_units_by_key.get(tuple(row[name] for name in ACCOUNT_DAY_KEY))
            == expected
        )


def test_feed_deduplication_keeps_latest_record_per_room(spark):
    versions = [
        ("F1", "A", 9, 1),
        ("F1 ", "a", 9, 2),
        ("F1", "A", 8, 4),
        ("F1", "A", None, 8),
        ("F1", None, None, 16),
    ]
    rows = [
        (
            record_id,
            MONDAY,
            "PWR",
            facility,
            "C1",
            room,
            hour and datetime(2023, 11, 7, hour),
            pallets,
        )
        for record_id, (facility, room, hour, pallets) in enumerate(versions)
    ]
    columns = [
        "record_id",
        *ACCOUNT_DAY_KEY,
        "room_id",
        "last_update_date",
        "current_pallets",
    ]
    assert collect_sorted_values(
        get_latest_records(spark.createDataFrame(rows, columns), ["room_id"]),
        "current_pallets",
    ) == [2, 16]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    movements_df = spark.range(200_000).selectExpr(
        "'PWR' AS source_system_code",
        "'F1' AS facility_id",
        "string(NULL) AS kpi_exclude_flag",
        "if(id % 4 = 0, 'ORDER', 'STORAGE') AS ref_type",
        "timestamp_ntz'2023-10-31 23:00:00' + make_dt_interval(int(id % 3)) AS actual_rcpt_ship_date",
        "string(id % 70001) AS item_id",
        "if(id % 5 = 0, '', NULL) AS whse_lot_number",
        "id AS hdr_internal_id",
    )
    periods_df = movements_df.withColumn(
        "period",
        F.expr("explode(array('all', left(string(actual_rcpt_ship_date), 7)))"),
    )
    exact_counts_df = periods_df.groupBy("period").agg(
        F.count("*").alias("movements"),
        F.expr(
            "count(DISTINCT item_id) FILTER (WHERE ref_type = 'STORAGE') AS item_count"
        ),
        F.expr(
            "count(DISTINCT hdr_internal_id) FILTER (WHERE ref_type = 'ORDER') AS out_total_orders"
        ),
    )
    estimates = collect_rows(approx_distinct_counts(movements_df).orderBy("period"))
    for estimate, expected in zip(
        estimates, collect_rows(exact_counts_df.orderBy("period")), strict=True
    ):
        assert estimate["period"] == expected.pop("period")
        assert pick(estimate, *expected) == pytest.approx(expected, rel=0.03)
        assert estimate["movements"] == expected["movements"]
        assert (estimate["whse_lot_count"], estimate["in_total_receipts"]) == (1, 0)

    duplicated_estimates_df = approx_distinct_counts(
        movements_df.union(movements_df).repartition(5)
    )
    assert_same_rows(
        duplicated_estimates_df,
        [row | {"movements": 2 * row["movements"]} for row in estimates],
    )


def test_approx_distinct_counts_are_exact_for_small_sites(spark, data_dir):
    exact_counts_sql = load_sql("exact_distinct_counts")
    assert_same_rows(
        kpi_approx_distinct_counts(spark, data_dir), run_sql(data_dir, exact_counts_sql)
    )


def test_lead_time_quantile_rank_error_is_within_half_percent(spark, tmp_path):
    hours = sorted((n * n) % 9973 - 50 for n in range(60_000))
    created_at = datetime(2023, 3, 1)
    order = {
        **SITE,
        "document_type": "ORDER",
        "status": "DISPATCHED",
        "create_date": created_at,
    }
    for part in range(3):
        shipped_orders = [
            {**order, "actual_rcpt_ship_date": created_at + timedelta(hours=h)}
            for h in hours[part::3]
        ]
        write_table(
            tmp_path,
            "document_hdr",
            [*shipped_orders, order, shipped_orders[0] | {"status": "OPEN"}],
            part=f"p{part}",
        )

    (site_row,) = collect_rows(lead_time_approx_quantiles(spark, str(tmp_path)))
    assert (site_row["header_rows"], site_row["min_hours"], site_row["max_hours"]) == (
        len(hours),
        hours[0],
        hours[-1],
    )
    for name, probability in QUANTILES.items():
        assert bisect_left(hours, site_row[name]) < ceil(
            (probability + 0.005) * len(hours)
        )
        assert bisect_right(hours, site_row[name]) >= floor(
            (probability - 0.005) * len(hours)
        )
        assert site_row[name] in hours
