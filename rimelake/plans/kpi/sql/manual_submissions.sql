SELECT try_cast(report_date AS DATE) AS report_date, filename, source_system_code, facility_id, customer_id,
       sap_customer_id, pallet_capacity AS current_pallet_capacity, current_units,
       current_pallet_occupancy_total AS current_pallet_occupancy, inbound_units AS in_units,
       inbound_total_documents AS in_total_receipts, outbound_units AS out_units,
       outbound_partial_pick_units AS out_casepick_unit_qty,
       adjustment_total_adjusted_units_total AS total_adjusted_units, 0::BIGINT AS in_loads_total,
       uoms_weight_uom AS weight_uom,
       if(regexp_full_match(last_update_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'),
          try_cast(last_update_date AS TIMESTAMP), NULL) AS last_update_date,
       [split_part(filename, '_', 1), split_part(filename, '_', 2)] AS stem, split_part(filename, '_', 3) AS sent
FROM manual_kpi_stg s
WHERE regexp_full_match(s.report_date, '\d{4}-\d\d-\d\d') AND try_cast(s.report_date AS DATE) >= DATE '0001-01-01'
