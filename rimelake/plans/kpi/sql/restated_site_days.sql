WITH late AS (SELECT * FROM inventory_consolidated WHERE report_date > actual_rcpt_ship_date::DATE)
SELECT actual_rcpt_ship_date::DATE AS report_date, source_system_code, facility_id FROM late
UNION
SELECT transaction_date::DATE, source_system_code, facility_id
FROM inventory_transaction
JOIN late USING (source_system_code, facility_id, customer_id, hdr_internal_id, ref_type, whse_lot_number)
WHERE ref_type IN ('ADJUSTMENT IN', 'ADJUSTMENT OUT')
