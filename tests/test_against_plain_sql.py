"""Every relational query must return the same result as its reference SQL."""

import pytest

from rimelake.plain_sql import load_sql
from rimelake.plans.analysis import cleaning, lists, rankings, texts
from rimelake.plans.kpi import (
    adjustments,
    estimates,
    manual,
    measures,
    metrics,
    nightly,
    occupancy,
    orders,
    reconciliation,
    reports,
    system,
)
from rimelake.plans.locations import master
from rimelake.plans.wms import backlog
from rimelake.streaming import locations, movements
from tests.support.tables import assert_same_rows, run_sql

QUERIES = [
    system.kpi_system_daily,
    system.kpi_late_rows_upsert,
    measures.kpi_outbound_pick_split,
    measures.kpi_site_rollup,
    occupancy.kpi_pallet_occupancy,
    occupancy.kpi_occupancy_slice_reload,
    orders.kpi_out_cuts,
    orders.kpi_amc_out_cuts,
    orders.kpi_avg_lead_time,
    adjustments.kpi_total_adjustments,
    adjustments.kpi_amc_adjustments,
    metrics.kpi_metric_staging,
    metrics.kpi_metric_merge,
    nightly.kpi_site_worklist,
    nightly.kpi_nightly_run,
    manual.kpi_manual_load,
    manual.kpi_manual_newest_file_rows,
    reports.kpi_system_manual_report,
    reconciliation.kpi_unmatched_customers,
    reconciliation.kpi_capacity_utilisation,
    reconciliation.kpi_legacy_parity,
    estimates.occupancy_trend_forecast,
    master.location_staging_prune,
    master.location_master_refresh,
    locations.location_master_stream,
    movements.kpi_movement_stream,
    backlog.xml_oldest_first_batch,
    backlog.xml_backlog_rounds,
    rankings.order_size_ranks,
    rankings.order_global_sort,
    rankings.movement_top_bottom,
    rankings.items_first_seen,
    rankings.stock_rising_pairs,
    cleaning.movement_measure_summary,
    cleaning.movement_mean_imputation,
    cleaning.movement_null_cleanup,
    lists.transaction_key_sums,
    lists.order_line_arrays,
    texts.word_count,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_reference(result_of, data_dir, query):
    result = result_of(query)
    expected = run_sql(data_dir, load_sql(query.__name__))
    assert expected, "the input should exercise the query"
    assert result.column_names == list(expected[0])
    assert_same_rows(result.to_pylist(), expected)
