SELECT p.report_date, p.source_system_code, p.facility_id, p.customer_id,
       sum(units_in)::DECIMAL(28, 4) AS amc_adjusted_units_plus,
       sum(units_out)::DECIMAL(28, 4) AS amc_adjusted_units_minus,
       (abs(sum(units_in)) + abs(sum(units_out)))::DECIMAL(28, 4) AS total_amc_adjusted_units
FROM {{adjustment_pairs}} p
JOIN {{amc_settings}} s
  ON s.key_nm = 'AMC_ADJUSTMENT_CODES' AND s.source_system_code = p.source_system_code AND s.value = p.reason_code
 AND s.facility_id IN (p.facility_id, '-', '%') AND s.customer_id IN (p.customer_id, '-', '----', '/')
GROUP BY ALL
