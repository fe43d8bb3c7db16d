SELECT * FROM location_stg
QUALIFY parsing_date = max(parsing_date) OVER (PARTITION BY source_system_code, facility_id)
