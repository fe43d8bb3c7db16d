WITH lead_times AS (
    SELECT report_date, source_system_code, facility_id, customer_id,
           avg(lead_time) AS avg_lead_time, sum(DISTINCT lead_time) AS legacy_lead_time
    FROM {{order_lead_times}}
    GROUP BY ALL
)
SELECT report_date, source_system_code, facility_id, customer_id, avg_lead_time, legacy_lead_time,
       total_adjusted_units, abs(total_adjusted_units_plus) AS legacy_adjusted_units
FROM lead_times FULL JOIN {{kpi_total_adjustments}} USING (report_date, source_system_code, facility_id, customer_id)
