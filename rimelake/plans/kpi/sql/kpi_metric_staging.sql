SELECT report_date, source_system_code, facility_id, customer_id, metrics_calculated_for,
       out_cut_units, avg_lead_time, total_adjusted_units_plus, total_adjusted_units_minus,
       total_amc_out_cut_units, amc_adjusted_units_plus, amc_adjusted_units_minus
FROM (
    SELECT *, 'OUTCUTS' AS metrics_calculated_for FROM {{kpi_out_cuts}}
    UNION ALL BY NAME SELECT *, 'AVGLEADTIME' AS metrics_calculated_for FROM {{kpi_avg_lead_time}}
    UNION ALL BY NAME SELECT *, 'TOTALADJUSTMENTS' AS metrics_calculated_for FROM {{kpi_total_adjustments}}
    UNION ALL BY NAME SELECT *, 'AMCOUTCUTS' AS metrics_calculated_for FROM {{kpi_amc_out_cuts}}
    UNION ALL BY NAME SELECT *, 'TOTALAMCADJUSTMENTS' AS metrics_calculated_for FROM {{kpi_amc_adjustments}}
)
