WITH punctual AS (
    SELECT * FROM inventory_consolidated WHERE (report_date > actual_rcpt_ship_date::DATE) IS NOT TRUE
), first_run AS (
    WITH inventory_consolidated AS (SELECT * FROM punctual) SELECT *, 1 AS run FROM {{kpi_system_daily}}
), restated AS (
    SELECT DISTINCT actual_rcpt_ship_date::DATE AS report_date, source_system_code, facility_id, 2 AS run
    FROM inventory_consolidated m
    WHERE m.report_date > actual_rcpt_ship_date::DATE
      AND kpi_exclude_flag IS NULL AND ref_type IN ('STORAGE', 'ORDER', 'RECEIPT')
)
SELECT report_date, source_system_code, facility_id, customer_id, sap_customer_id,
       k.current_units, k.in_units, k.out_units, k.out_total_orders,
       coalesce(first_run.run, 2) AS created_run, coalesce(restated.run, 1) AS updated_run
FROM {{kpi_system_daily}} k
LEFT JOIN first_run USING (report_date, source_system_code, facility_id, customer_id, sap_customer_id)
LEFT JOIN restated USING (report_date, source_system_code, facility_id)
