WITH staged AS (
    SELECT * FROM {{kpi_metric_staging}}
), with_totals AS (
    SELECT * FROM staged
    UNION ALL
    SELECT * REPLACE ('-' AS customer_id) FROM staged
    WHERE customer_id <> '-' AND metrics_calculated_for NOT IN ('OUTCUTS', 'AVGLEADTIME')
), listed AS (
    SELECT DISTINCT source_system_code, facility_id, customer_id, coalesce(sap_customer_id, '-') AS sap_customer_id
    FROM customerinfo
), metrics AS (
    SELECT report_date, source_system_code, facility_id, customer_id, sap_customer_id,
           sum(out_cut_units) AS out_cut_units, sum(avg_lead_time) AS avg_lead_time,
           sum(total_adjusted_units_plus)::DECIMAL(28, 4) AS total_adjusted_units_plus,
           sum(total_adjusted_units_minus)::DECIMAL(28, 4) AS total_adjusted_units_minus,
           sum(abs(total_adjusted_units_plus) + abs(total_adjusted_units_minus))::DECIMAL(28, 4)
               AS total_adjusted_units,
           sum(total_amc_out_cut_units) AS total_amc_out_cut_units,
           sum(amc_adjusted_units_plus)::DECIMAL(28, 4) AS amc_adjusted_units_plus,
           sum(amc_adjusted_units_minus)::DECIMAL(28, 4) AS amc_adjusted_units_minus,
           sum(abs(amc_adjusted_units_plus) + abs(amc_adjusted_units_minus))::DECIMAL(28, 4)
               AS total_amc_adjusted_units
    FROM with_totals JOIN listed USING (source_system_code, facility_id, customer_id)
    GROUP BY ALL
), system_kpis AS (
    SELECT report_date, source_system_code, facility_id, customer_id, sap_customer_id,
           current_units, in_units, out_units, current_pallet_capacity
    FROM {{kpi_system_daily}}
)
SELECT * FROM system_kpis
FULL JOIN metrics USING (report_date, source_system_code, facility_id, customer_id, sap_customer_id)
