SELECT report_date, trim(source_system_code, ' ') AS source_system_code, trim(facility_id, ' ') AS facility_id,
       count(*) AS movements, count(*) FILTER (actual_rcpt_ship_date::DATE < report_date) AS late_movements,
       min(actual_rcpt_ship_date::DATE) AS earliest_day
FROM inventory_consolidated
WHERE report_date IS NOT NULL
GROUP BY 1, 2, 3
