WITH s AS (
    SELECT DISTINCT report_date, source_system_code, facility_id, customer_id, current_units, in_units, out_units
    FROM {{kpi_system_daily}} WHERE customer_id <> '-'
), m AS (
    SELECT report_date, source_system_code, facility_id, customer_id,
           coalesce(sum(current_units), 0)::DECIMAL(28, 4) AS current_units,
           coalesce(sum(in_units), 0)::DECIMAL(28, 4) AS in_units,
           coalesce(sum(out_units), 0)::DECIMAL(28, 4) AS out_units
    FROM {{kpi_manual_load}}
    WHERE source_system_code IS NOT NULL AND facility_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT report_date, source_system_code, facility_id, customer_id,
       CASE WHEN m.report_date IS NULL THEN 'system' WHEN s.report_date IS NULL THEN 'manual' ELSE 'both' END AS origin,
       s.current_units AS system_current_units, m.current_units AS manual_current_units,
       s.in_units AS system_in_units, m.in_units AS manual_in_units,
       s.out_units AS system_out_units, m.out_units AS manual_out_units,
       (m.out_units - s.out_units)::DECIMAL(28, 4) AS out_units_gap
FROM s FULL JOIN m USING (report_date, source_system_code, facility_id, customer_id)
