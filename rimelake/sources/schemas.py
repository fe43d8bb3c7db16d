"""Key columns, decimal types and schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

# The same facility ID can occur in two source systems, so the site key needs both columns.
SITE_KEY = ["source_system_code", "facility_id"]
ACCOUNT_KEY = [*SITE_KEY, "customer_id"]
SITE_DAY_KEY = ["report_date", *SITE_KEY]
ACCOUNT_DAY_KEY = ["report_date", *ACCOUNT_KEY]

QUANTITY = "decimal(18,4)"
TOTAL = "decimal(28,4)"


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build the DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


MOVEMENT_MEASURES = [
    "units",
    "net_weight",
    "gross_weight",
    "catch_weight",
    "volume",
    "receipt_pallet_count_calc",
    "mixed_pallet_count_calc",
    "receipt_occupancy_count_calc",
    "mixed_occupancy_count_calc",
    "billing_occupancy_count_calc",
    "lpn_count_calc",
    "legacy_receipt_case_pick_calc",
    "legacy_billing_case_pick_calc",
]

MOVEMENTS = f"""
    {columns_ddl(ACCOUNT_KEY, "string")}, ref_type string, actual_rcpt_ship_date timestamp_ntz, report_date date,
    hdr_internal_id bigint, item_id string, whse_lot_number string, storage_type string,
    kpi_exclude_flag string, {columns_ddl(MOVEMENT_MEASURES, QUANTITY)}"""

LOCATION_ATTRIBUTES = f"""
    location_id string, temperature_uom string, linear_uom string, weight_uom string, building_id string,
    room_id string, temperature {QUANTITY}, aisle_id string, bin_id string, level_id string,
    eng_capacity bigint, total_pp bigint, used_pp bigint, available_pp bigint, locked_pp bigint,
    rack_height {QUANTITY}, max_prod bigint, max_lot bigint, fragm_pct {QUANTITY},
    rack_max_weight {QUANTITY}"""

STAGED_LOCATIONS = f"""
    {columns_ddl(SITE_KEY, "string")}, parsing_date string, create_date timestamp_ntz, {LOCATION_ATTRIBUTES}"""

LANDED_FILES = "path string, modified_at timestamp_ntz, content binary"

INPUT_SCHEMAS = {
    "inventory_consolidated": MOVEMENTS,
    "document_hdr": f"""
        {columns_ddl(SITE_KEY, "string")}, internal_id bigint, document_type string, status string,
        day_of_ship_rcv date, actual_rcpt_ship_date timestamp_ntz, create_date timestamp_ntz""",
    "document_dtl": f"""
        {columns_ddl(SITE_KEY, "string")}, hdr_internal_id bigint, internal_id bigint, document_type string,
        customer_id string, cut_units {QUANTITY}, cut_reason_code string""",
    "inventory_transaction": f"""
        {columns_ddl(SITE_KEY, "string")}, hdr_internal_id bigint, ref_type string, transaction_date timestamp_ntz,
        customer_id string, whse_lot_number string, units {QUANTITY}, reason_code string""",
    "customerinfo": columns_ddl([*ACCOUNT_KEY, "sap_customer_id"], "string"),
    "facilityinfo": f"{columns_ddl(SITE_KEY, 'string')}, pallet_capacity bigint",
    "cfg_customer_settings": columns_ddl(
        [*ACCOUNT_KEY, "key_nm", "value", "misc1", "misc2"], "string"
    ),
    "location_stg": STAGED_LOCATIONS,
    "xml_files": LANDED_FILES,
    "upload_files": LANDED_FILES,
    "program_events": "message_id bigint, received_at timestamp_ntz, body string",
}
