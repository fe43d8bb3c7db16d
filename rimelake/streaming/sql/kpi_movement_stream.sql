SELECT actual_rcpt_ship_date::DATE AS report_date, source_system_code, facility_id,
       coalesce(customer_id, '-') AS customer_id, count(*) AS movements,
       coalesce(sum(units) FILTER (ref_type = 'STORAGE'), 0)::DECIMAL(28, 4) AS current_units,
       coalesce(sum(units) FILTER (ref_type = 'ORDER'), 0)::DECIMAL(28, 4) AS out_units,
       coalesce(sum(units) FILTER (ref_type = 'RECEIPT'), 0)::DECIMAL(28, 4) AS in_units,
       round(sum(if(ref_type = 'ORDER',
                    coalesce(receipt_pallet_count_calc, 0) + coalesce(mixed_pallet_count_calc, 0), 0)))::BIGINT
           AS out_pallets
FROM inventory_consolidated
WHERE kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL AND ref_type IN ('STORAGE', 'ORDER', 'RECEIPT')
GROUP BY 1, 2, 3, 4
