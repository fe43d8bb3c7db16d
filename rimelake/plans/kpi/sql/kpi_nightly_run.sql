WITH occupancy AS (
    SELECT strptime(report_date::VARCHAR, '%Y%m%d')::DATE AS report_date, source_system_code, facility_id,
           count(*) AS stored, sum(lpn_occupancy_total) AS lpns
    FROM {{kpi_pallet_occupancy}}
    GROUP BY 1, 2, 3
), kpis AS (
    SELECT report_date, source_system_code, facility_id, count(*) AS stored,
           sum(out_units) FILTER (customer_id <> '-') AS shipped,
           sum(out_cut_units) FILTER (customer_id <> '-') AS cut,
           sum(total_adjusted_units) FILTER (customer_id <> '-') AS adjusted
    FROM {{kpi_metric_merge}}
    GROUP BY ALL
)
SELECT report_date, source_system_code, facility_id,
       coalesce(occupancy.stored, 0) AS occupancy_rows, coalesce(lpns, 0)::DECIMAL(28, 4) AS lpn_occupancy_total,
       coalesce(kpis.stored, 0) AS kpi_rows, coalesce(shipped, 0)::DECIMAL(28, 4) AS out_units,
       coalesce(cut, 0) AS out_cut_units, coalesce(adjusted, 0)::DECIMAL(28, 4) AS total_adjusted_units
FROM {{kpi_site_worklist}}
LEFT JOIN occupancy USING (report_date, source_system_code, facility_id)
LEFT JOIN kpis USING (report_date, source_system_code, facility_id)
