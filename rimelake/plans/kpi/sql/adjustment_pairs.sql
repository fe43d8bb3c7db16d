SELECT t.transaction_date::DATE AS report_date, source_system_code, facility_id, customer_id, t.reason_code,
       if(ref_type = 'ADJUSTMENT IN', coalesce(t.units, 0), 0) AS units_in,
       if(ref_type = 'ADJUSTMENT OUT', coalesce(t.units, 0), 0) AS units_out
FROM inventory_transaction t
JOIN inventory_consolidated m
     USING (source_system_code, facility_id, hdr_internal_id, ref_type, whse_lot_number, customer_id)
WHERE ref_type IN ('ADJUSTMENT IN', 'ADJUSTMENT OUT')
  AND t.transaction_date IS NOT NULL AND m.actual_rcpt_ship_date IS NOT NULL
