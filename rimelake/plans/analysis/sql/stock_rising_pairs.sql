WITH series AS (
    SELECT source_system_code, facility_id, coalesce(customer_id, '-') AS customer_id,
           actual_rcpt_ship_date::DATE AS from_day, coalesce(sum(units), 0)::DECIMAL(28, 4) AS from_units
    FROM inventory_consolidated WHERE ref_type = 'STORAGE' AND actual_rcpt_ship_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT source_system_code, facility_id, customer_id, from_day, lead(from_day) OVER by_day AS to_day,
       from_units, lead(from_units) OVER by_day AS to_units
FROM series
WINDOW by_day AS (PARTITION BY source_system_code, facility_id, customer_id ORDER BY from_day)
QUALIFY to_units > from_units
