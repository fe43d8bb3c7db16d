SELECT report_date, source_system_code, facility_id, customer_id,
       sum(units_in)::DECIMAL(28, 4) AS total_adjusted_units_plus,
       sum(units_out)::DECIMAL(28, 4) AS total_adjusted_units_minus,
       (abs(sum(units_in)) + abs(sum(units_out)))::DECIMAL(28, 4) AS total_adjusted_units
FROM {{adjustment_pairs}}
GROUP BY ALL
