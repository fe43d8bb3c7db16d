"""Integration tests for table-to-table jobs: the nightly pipeline, restatements, dock KPIs and exports."""

import json
import shutil
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rimelake.plain_sql import load_sql
from rimelake.plans import export
from rimelake.plans.job_log import JOB_LOG, logged_job
from rimelake.plans.kpi.kpi_table import KPI_KEY, KPI_TABLE, merge_kpis
from rimelake.plans.kpi.restatement import kpi_late_restatement
from rimelake.plans.scope import Scope
from rimelake.plans.wms.consolidation import CONSOLIDATED, CORRECTED_DAYS
from rimelake.plans.wms.night import summarize_nightly_run, run_nightly_pipeline
from rimelake.plans.wms.staging import build_staged_store
from rimelake.plans.wms.turn_times import DockRules, merge_dock_kpis
from rimelake.sources.schemas import SITE_KEY, SITE_DAY_KEY
from rimelake.sources.tables import Inputs
from tests.support import plain_xml
from tests.support.odd_files import (
    NOON,
    document_xml,
    document_list_xml,
    document_line_xml,
    inventory_xml,
    make_xml_file,
)
from tests.support.plain_values import groups, pick, non_null_values
from tests.support.tables import (
    assert_same_rows,
    read_table,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_table,
)

SUNDAY = date(2023, 11, 5)
MONDAY = date(2023, 11, 6)


def copy_tables(source_dir, target_dir, *table_names):
    for name in ("cfg_customer_settings", "customerinfo", "facilityinfo", *table_names):
        shutil.copy(f"{source_dir}/{name}.parquet", target_dir)


def write_fact_tables(target_dir, movements, source_dir):
    """Write the expected inputs of the nightly KPIs: the movements and the latest version of each document."""
    modified_at_by_path = {
        file["path"]: file["modified_at"] for file in plain_xml.files(source_dir)
    }
    header_versions = [
        row
        for row in plain_xml.document_header_refresh(source_dir)
        if row["internal_id"] is not None
    ]
    latest_headers = {}
    for _, versions in groups(
        header_versions, *SITE_KEY, "internal_id", "document_type"
    ):
        row = max(
            versions,
            key=lambda version: (
                modified_at_by_path[version["path"]],
                version["path"],
                version["doc_pos"],
            ),
        )
        shipped_at = row["actual_rcpt_ship_date"]
        latest_headers[row["path"], row["doc_pos"]] = row | {
            "day_of_ship_rcv": shipped_at and shipped_at.date()
        }
    lines = [
        latest_headers[row["path"], row["doc_pos"]]
        | row
        | {"internal_id": row["line_pos"]}
        for row in plain_xml.document_detail_refresh(source_dir)
        if (row["path"], row["doc_pos"]) in latest_headers and row["inventory_pos"] == 1
    ]
    movement_paths = {row["path"] for row in movements}
    transactions = [
        row
        for row in plain_xml.adjustment_inventory_rows(source_dir)
        if row["path"] in movement_paths
    ]
    write_table(target_dir, "inventory_consolidated", movements)
    write_table(target_dir, "inventory_transaction", transactions)
    write_table(target_dir, "document_hdr", latest_headers.values())
    write_table(target_dir, "document_dtl", lines)
    copy_tables(source_dir, target_dir)


def test_nightly_pipeline_builds_kpis_from_landed_files_and_rerun_is_noop(
    spark, store, sample_dir, tmp_path
):
    inputs = Inputs(spark, sample_dir)
    run_nightly_pipeline(
        store, inputs.table("xml_files", spread_by="path"), inputs, Scope(), "night"
    )

    write_fact_tables(tmp_path, collect_rows(store.read(CONSOLIDATED)), sample_dir)
    query_names = ("kpi_metric_merge", "kpi_system_daily", "kpi_pallet_occupancy")
    metric_rows, system_rows, occupancy_rows = (
        run_sql(str(tmp_path), load_sql(name)) for name in query_names
    )
    occupancy_totals = Counter()
    for row in occupancy_rows:
        for customer in {row["customer_id"], "-"}:
            occupancy_totals[
                str(row["report_date"]), row[SITE_KEY[0]], row[SITE_KEY[1]], customer
            ] += row["lpn_occupancy_total"]
    result_df = summarize_nightly_run(store)
    expected = []
    for key, rows in groups(metric_rows + system_rows, *KPI_KEY):
        day, *account, _ = key.values()
        merged_row = dict.fromkeys(result_df.columns) | rows[0] | rows[-1]
        expected.append(
            pick(merged_row, *result_df.columns)
            | {"lpn_occupancy_total": occupancy_totals[f"{day:%Y%m%d}", *account]}
        )
    assert all(non_null_values(expected, name) for name in result_df.columns)
    assert_same_rows(result_df, expected)

    folders_before = [
        store.snapshot().folders(table) for table in (CONSOLIDATED, KPI_TABLE)
    ]
    run_nightly_pipeline(store, inputs.table("xml_files"), inputs, Scope(), "night")
    assert [
        store.snapshot().folders(table) for table in (CONSOLIDATED, KPI_TABLE)
    ] == folders_before
    assert set(collect_sorted_values(store.read(JOB_LOG), "run_id", "result")) == {
        ("night", "OK")
    }


def test_later_nightly_run_retracts_kpis_of_redated_and_emptied_orders(
    spark, store, odd_dir, tmp_path
):
    accounts = [
        ("PWR", facility, customer, "S1")
        for facility in ("F1", "F2")
        for customer in ("C1", "C2", "C3")
    ]
    customers_df = spark.createDataFrame(accounts, KPI_KEY[1:])
    inputs = Inputs(spark, odd_dir).replacing(customerinfo=customers_df)

    def make_order_xml(order_id, status="DISPATCHED", day=SUNDAY):
        xml = document_xml(
            order_id, document_line_xml(1, inventory_xml(units=order_id)), status
        )
        return xml.replace("C1", f"C{order_id}").replace(str(SUNDAY), str(day))

    def run_and_collect_kpis(day, *files):
        write_table(tmp_path / str(day), "xml_files", files)
        run_nightly_pipeline(
            store,
            Inputs(spark, str(tmp_path / str(day))).table("xml_files"),
            inputs,
            Scope.of_days([day]),
        )
        return collect_sorted_values(
            store.read(KPI_TABLE),
            "report_date",
            SITE_KEY[1],
            "customer_id",
            "out_units",
            "out_cut_units",
        )

    other_site_file = make_xml_file(
        "DOCUMENT", "other.xml", document_list_xml(make_order_xml(1)), site="PWR/F2"
    )
    initial_kpis = run_and_collect_kpis(
        MONDAY,
        make_xml_file(
            "DOCUMENT", "first.xml", document_list_xml(*map(make_order_xml, (1, 2, 3)))
        ),
        other_site_file,
    )
    assert initial_kpis == [
        *((SUNDAY, "F1", f"C{n}", n, 0.5) for n in (1, 2, 3)),
        (SUNDAY, "F2", "C1", 1, 0.5),
    ]
    with logged_job(store, "DOCK_KPIS") as job:
        dock_kpis_df = store.read(KPI_TABLE).filter("customer_id = 'C3'")
        in_dock_col = F.from_json(
            F.lit('{"loads_total": 1}'), dock_kpis_df.schema["in_dock"].dataType
        )
        merge_kpis(job, dock_kpis_df.select(*KPI_KEY, in_dock_col.alias("in_dock")))

    saturday = SUNDAY - timedelta(1)
    tuesday = MONDAY + timedelta(1)
    corrected_xml = document_list_xml(
        make_order_xml(1, day=saturday),
        document_xml(2, ""),
        make_order_xml(3, "CANCELLED", saturday),
    )
    assert run_and_collect_kpis(
        tuesday,
        make_xml_file("DOCUMENT", "again.xml", corrected_xml, NOON + timedelta(1)),
    ) == [
        (saturday, "F1", "C1", 1, 0.5),
        # Cut units are counted regardless of order status.
        (saturday, "F1", "C3", None, 0.5),
        (SUNDAY, "F1", "C3", None, None),
        (SUNDAY, "F2", "C1", 1, 0.5),
    ]
    dock_kpis_df = store.read(KPI_TABLE).dropna(subset="in_dock")
    assert collect_sorted_values(
        dock_kpis_df, "report_date", "customer_id", "in_dock.loads_total"
    ) == [(SUNDAY, "C3", 1)]
    assert not store.snapshot().folders(CORRECTED_DAYS)


def expected_totals(data_dir):
    query_names = {
        "occupancy": "kpi_pallet_occupancy",
        "staged": "kpi_metric_staging",
        "kpi": "kpi_metric_merge",
    }
    rows = [
        row | {"table": table}
        for table, name in query_names.items()
        for row in run_sql(data_dir, load_sql(name))
    ]
    normalized_rows = [
        row | {"report_date": date.fromisoformat(str(row["report_date"]))}
        for row in rows
    ]
    for key, group in groups(normalized_rows, *SITE_DAY_KEY):
        customer_rows = [
            row for row in group if row["table"] == "kpi" and row["customer_id"] != "-"
        ]
        yield {
            **key,
            **{
                f"{table}_rows": sum(row["table"] == table for row in group)
                for table in query_names
            },
            "lpn_occupancy_total": sum(
                row.get("lpn_occupancy_total", 0) for row in group
            ),
            **{
                name: sum(non_null_values(customer_rows, name))
                for name in ("out_units", "total_adjusted_units")
            },
            "total_amc_adjusted_units": sum(
                non_null_values(customer_rows, "total_amc_adjusted_units")
            ),
            **{
                name: sum(non_null_values(customer_rows, name), 0.0)
                for name in ("out_cut_units", "total_amc_out_cut_units")
            },
        }


def test_restating_affected_days_matches_full_recompute(spark, data_dir, tmp_path):
    on_time_sql = "FROM inventory_consolidated WHERE (report_date > actual_rcpt_ship_date::DATE) IS NOT TRUE"
    write_table(tmp_path, "inventory_consolidated", run_sql(data_dir, on_time_sql))
    copy_tables(
        data_dir, tmp_path, "document_hdr", "document_dtl", "inventory_transaction"
    )
    restated_site_days = run_sql(data_dir, load_sql("restated_site_days"))

    first_run_rows = [
        row | {"run_no": 1, "restated": False} for row in expected_totals(str(tmp_path))
    ]
    second_run_rows = [
        row | {"run_no": 2, "restated": pick(row, *SITE_DAY_KEY) in restated_site_days}
        for row in expected_totals(data_dir)
    ]
    assert_same_rows(
        kpi_late_restatement(spark, data_dir), first_run_rows + second_run_rows
    )


def test_dock_kpi_merge_preserves_other_kpi_columns(spark, odd_dir):
    store = build_staged_store(spark, odd_dir, "APPOINTMENT")
    customers_df = spark.createDataFrame(
        [("PWR", "F1", customer, "S1") for customer in ("C1", "-")], KPI_KEY[1:]
    )
    with logged_job(store, "SYSTEM_KPIS") as job:
        merge_kpis(
            job,
            customers_df.limit(1).withColumns(
                {"report_date": F.lit(MONDAY), "item_count": F.lit(7)}
            ),
        )
    for _ in range(2):
        inputs = Inputs(spark, odd_dir).replacing(customerinfo=customers_df)
        merge_dock_kpis(store, inputs, DockRules(datetime(2023, 11, 20)))

    measure_columns = [
        "loads_total",
        "no_show_appointments",
        "loads_live_late",
        "loads_live_late_ntot",
        "total_turn_time",
    ]
    monday_df = (
        store.read(KPI_TABLE)
        .filter(F.col("report_date") == MONDAY)
        .select("*", "in_dock.*")
    )
    assert collect_sorted_values(
        monday_df, "customer_id", "item_count", *measure_columns
    ) == [
        ("-", None, 4, 1, 1, 1, 240.5),
        ("C1", 7, 4, 1, 1, 1, 240.5),
    ]


def read_published_rows(export_dir):
    """Read the packages listed in the latest manifest, as a downstream consumer without Spark would."""
    packages = map(
        json.loads,
        max(export_dir.glob("manifests/[0-9]*.json")).read_text().splitlines(),
    )
    files = [
        path
        for package in packages
        for path in (export_dir / package["folder"]).glob("part-*")
    ]
    return [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]


def test_export_matches_source_and_rerun_overwrites_only_days_in_scope(
    spark, odd_dir, tmp_path
):
    movements_df = Inputs(spark, odd_dir).table("inventory_consolidated")
    source_rows = read_table(odd_dir, "inventory_consolidated")
    export.export_packages(spark, {"movements": movements_df}, str(tmp_path))
    assert_same_rows(read_published_rows(tmp_path), source_rows)
    control_totals_sql = """SELECT report_date, count(*) AS row_count, count(DISTINCT (source_system_code, facility_id)) AS sites,
        count(DISTINCT customer_id) AS customers, sum(units) AS control_units, sum(gross_weight) AS control_weight
        FROM inventory_consolidated GROUP BY ALL"""
    manifest_df = (
        export.read_manifest(spark, str(tmp_path))
        .filter("files >= 1")
        .drop("table_name", "files", "folder")
    )
    assert_same_rows(manifest_df, run_sql(odd_dir, control_totals_sql))

    rerun_tables = {
        "movements": movements_df.filter(F.col("report_date") == MONDAY).filter(
            "ref_type = 'ORDER'"
        )
    }
    export.export_packages(
        spark, rerun_tables, str(tmp_path), Scope.between(SUNDAY, MONDAY)
    )
    replacement_rows = [
        row
        for row in source_rows
        if row["report_date"] == MONDAY and row["ref_type"] == "ORDER"
    ]
    out_of_scope_rows = [
        row for row in source_rows if row["report_date"] not in (SUNDAY, MONDAY)
    ]
    assert_same_rows(
        read_published_rows(tmp_path), replacement_rows + out_of_scope_rows
    )


def test_package_with_mismatched_control_totals_is_not_published(
    spark, odd_dir, tmp_path
):
    nondeterministic_df = (
        Inputs(spark, odd_dir)
        .table("inventory_consolidated")
        .withColumn("units", F.unix_micros(F.now()))
    )
    with pytest.raises(export.ControlTotalsMismatchError):
        export.export_packages(spark, {"movements": nondeterministic_df}, str(tmp_path))
    assert export.read_manifest(spark, str(tmp_path)).isEmpty()
