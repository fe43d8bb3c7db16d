SELECT strftime(actual_rcpt_ship_date, '%Y%m%d')::BIGINT AS report_date, source_system_code, facility_id, customer_id,
       CASE storage_type WHEN 'C' THEN 'COOLER' WHEN 'F' THEN 'FREEZER' WHEN 'D' THEN 'DRY'
            ELSE coalesce(upper(storage_type), 'N/A') END AS storage_type,
       sum(coalesce(billing_occupancy_count_calc, 0))::DECIMAL(28, 4) AS customer_occupancy_total,
       if(source_system_code IN ('PWR', 'P2', 'PAU'),
          sum(coalesce(lpn_count_calc, 0)),
          sum(coalesce(receipt_occupancy_count_calc, 0) + coalesce(mixed_occupancy_count_calc, 0))
       )::DECIMAL(28, 4) AS receipt_occupancy_total,
       sum(coalesce(lpn_count_calc, 0))::DECIMAL(28, 4) AS lpn_occupancy_total
FROM inventory_consolidated
WHERE ref_type = 'STORAGE' AND actual_rcpt_ship_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
