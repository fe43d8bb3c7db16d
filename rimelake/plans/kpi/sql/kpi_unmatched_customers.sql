SELECT source_system_code, facility_id, coalesce(customer_id, '-') AS customer_id,
       if(coalesce(m.customer_id, '-') = '-', 'no_customer', 'unlisted') AS reason,
       count(*) AS movements, count(DISTINCT actual_rcpt_ship_date::DATE) AS active_days,
       coalesce(sum(units) FILTER (ref_type = 'STORAGE'), 0)::DECIMAL(28, 4) AS current_units,
       coalesce(sum(units) FILTER (ref_type = 'ORDER'), 0)::DECIMAL(28, 4) AS out_units,
       coalesce(sum(units) FILTER (ref_type = 'RECEIPT'), 0)::DECIMAL(28, 4) AS in_units
FROM inventory_consolidated m
ANTI JOIN (SELECT * FROM customerinfo WHERE customer_id <> '-') USING (source_system_code, facility_id, customer_id)
WHERE kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL AND ref_type IN ('STORAGE', 'ORDER', 'RECEIPT')
GROUP BY 1, 2, 3, 4
