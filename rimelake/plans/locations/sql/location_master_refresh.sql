WITH early AS (
    SELECT * FROM location_stg WHERE parsing_date < '20231106'
), offers AS (
    (WITH location_stg AS (SELECT * FROM early) SELECT *, 1 AS refresh_no FROM {{latest_deliveries}})
    UNION ALL
    SELECT *, 2 FROM {{latest_deliveries}}
), timed AS (
    SELECT *, max(create_date) OVER (PARTITION BY source_system_code, facility_id, refresh_no) AS exported_at
    FROM offers
)
SELECT * EXCLUDE (parsing_date, create_date, exported_at, refresh_no), create_date AS wms_create_dt, refresh_no
FROM timed
WHERE create_date::DATE = exported_at::DATE
QUALIFY 1 = rank() OVER (PARTITION BY source_system_code, facility_id ORDER BY exported_at DESC, refresh_no)
