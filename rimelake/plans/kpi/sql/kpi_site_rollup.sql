SELECT actual_rcpt_ship_date::DATE AS report_date, source_system_code, facility_id, customer_id,
       grouping(customer_id) = 1 AS is_total,
       coalesce(sum(units) FILTER (ref_type = 'STORAGE'), 0)::DECIMAL(28, 4) AS current_units,
       coalesce(sum(units) FILTER (ref_type = 'ORDER'), 0)::DECIMAL(28, 4) AS out_units,
       coalesce(sum(units) FILTER (ref_type = 'RECEIPT'), 0)::DECIMAL(28, 4) AS in_units,
       count(DISTINCT item_id) FILTER (ref_type = 'STORAGE') AS item_count,
       count(DISTINCT hdr_internal_id) FILTER (ref_type = 'ORDER') AS out_total_orders
FROM inventory_consolidated
WHERE kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL AND ref_type IN ('STORAGE', 'ORDER', 'RECEIPT')
GROUP BY actual_rcpt_ship_date::DATE, source_system_code, facility_id, ROLLUP (customer_id)
