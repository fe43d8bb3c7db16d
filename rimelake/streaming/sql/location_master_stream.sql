WITH winners AS (
    SELECT source_system_code, facility_id, parsing_date, max(create_date) AS wms_create_dt
    FROM location_stg WHERE create_date IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY 1 = rank() OVER (PARTITION BY source_system_code, facility_id ORDER BY max(create_date) DESC, parsing_date)
)
SELECT source_system_code, facility_id, parsing_date, wms_create_dt, count(*) AS location_rows,
       coalesce(sum(total_pp), 0)::BIGINT AS total_pp, coalesce(sum(used_pp), 0)::BIGINT AS used_pp,
       coalesce(sum(available_pp), 0)::BIGINT AS available_pp
FROM location_stg JOIN winners USING (source_system_code, facility_id, parsing_date)
WHERE create_date::DATE = wms_create_dt::DATE
GROUP BY 1, 2, 3, 4
