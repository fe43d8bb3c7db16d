SELECT DISTINCT actual_rcpt_ship_date::DATE AS report_date, source_system_code, facility_id,
       coalesce(customer_id, '-') AS customer_id, hdr_internal_id
FROM inventory_consolidated
WHERE ref_type = 'ORDER' AND actual_rcpt_ship_date IS NOT NULL
