SELECT report_date, filename, source_system_code, facility_id, customer_id, current_units, in_units, out_units,
       count(DISTINCT sent) OVER (PARTITION BY report_date, stem) AS versions
FROM {{manual_submissions}}
QUALIFY sent = max(sent) OVER (PARTITION BY report_date, stem)
