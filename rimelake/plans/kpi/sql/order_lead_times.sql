SELECT report_date, source_system_code, facility_id, customer_id, hdr_internal_id,
       sum(lead_hours)::DOUBLE / (24 * count(lead_hours)) AS lead_time
FROM {{order_days}} JOIN {{shipped_headers}} USING (source_system_code, facility_id, hdr_internal_id)
WHERE status = 'DISPATCHED'
GROUP BY ALL
