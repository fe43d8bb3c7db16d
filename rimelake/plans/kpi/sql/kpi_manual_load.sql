SELECT * EXCLUDE (stem, sent)
FROM {{manual_submissions}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY report_date, stem
    ORDER BY sent DESC, customer_id, current_pallet_capacity, current_pallet_occupancy, current_units, facility_id,
             filename, in_total_receipts, in_units, last_update_date, out_casepick_unit_qty, out_units,
             sap_customer_id, source_system_code, total_adjusted_units, weight_uom)
