WITH marked AS (
    SELECT *, parsing_date = max(parsing_date) OVER (PARTITION BY source_system_code, facility_id) AS kept
    FROM location_stg
)
SELECT source_system_code, facility_id, max(parsing_date) AS parsing_date, count(DISTINCT parsing_date) AS deliveries,
       count(*) FILTER (kept) AS rows_kept, count(*) FILTER (NOT kept) AS rows_deleted,
       count(DISTINCT location_id) FILTER (kept) AS locations, max(create_date) FILTER (kept) AS latest_create_date
FROM marked
GROUP BY 1, 2
