"""File and event queries must match their plain Python reference implementations."""

import pytest

from rimelake.plans.programs import accounts, events, flat_load
from rimelake.plans.programs import staging as program_staging
from rimelake.plans.uploads import commitments, flash, routing
from rimelake.plans.wms import (
    completeness,
    daily,
    documents,
    flatten,
    interfaces,
    items,
    location_files,
    manual_files,
    parsing,
    staging,
    turn_times,
)
from rimelake.streaming import intake, programs
from tests.support import plain_programs, plain_uploads, plain_xml
from tests.support.tables import assert_same_rows

QUERIES = {
    plain_xml: [
        interfaces.xml_file_classification,
        parsing.xml_encoding_fallback,
        parsing.xml_tree_to_json,
        flatten.snapshot_inventory_rows,
        flatten.adjustment_inventory_rows,
        flatten.appointment_note_rows,
        flatten.trading_partner_rows,
        flatten.iteminfo_rows,
        flatten.manual_kpi_occupancy_rows,
        flatten.location_rows_default_units,
        documents.document_header_refresh,
        documents.document_detail_refresh,
        staging.staging_two_day_lookback,
        daily.staging_daily_run,
        completeness.interface_completeness_report,
        completeness.site_missing_interfaces,
        intake.xml_intake_stream,
        items.item_master_refresh,
        location_files.location_master_from_xml,
        manual_files.kpi_manual_from_xml,
        turn_times.kpi_dock_turn_times,
    ],
    plain_uploads: [
        routing.flash_file_routing,
        routing.commitments_file_routing,
        flash.flash_consolidation,
        flash.flash_table_load,
        flash.flash_file_audit,
        intake.flash_intake_stream,
        commitments.commitments_latest_load,
        commitments.commitments_backlog_load,
        commitments.commitments_clean_export,
        commitments.commitments_monthly_totals,
    ],
    plain_programs: [
        events.program_event_quarantine,
        programs.program_event_landing,
        programs.program_queue_messages,
        programs.program_replace_upsert,
        programs.program_patch_upsert,
        program_staging.program_staging_load,
        program_staging.program_key_uniqueness,
        program_staging.program_daily_load_report,
        accounts.program_rates_decode,
        accounts.program_account_lookup,
        accounts.program_commitment_vs_occupancy,
        flat_load.program_json_flatten_load,
    ],
}

CASES = [
    pytest.param(query, getattr(reference_module, query.__name__), id=query.__name__)
    for reference_module, queries in QUERIES.items()
    for query in queries
]


@pytest.mark.parametrize("query, plain_version", CASES)
def test_query_matches_python_reference(result_of, data_dir, query, plain_version):
    expected = list(plain_version(data_dir))
    assert expected, "the input should exercise the query"
    assert_same_rows(result_of(query).to_pylist(), expected)
