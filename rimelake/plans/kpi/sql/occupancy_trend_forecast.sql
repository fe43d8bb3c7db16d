WITH points AS (
    SELECT source_system_code, facility_id, coalesce(customer_id, '-') AS customer_id,
           actual_rcpt_ship_date::DATE - DATE '2023-11-13' AS x,
           sum(coalesce(billing_occupancy_count_calc, 0))::DOUBLE AS y
    FROM inventory_consolidated
    WHERE ref_type = 'STORAGE' AND actual_rcpt_ship_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
), lines AS (
    SELECT source_system_code, facility_id, customer_id, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM points WHERE x < 0 GROUP BY ALL HAVING count(*) >= 3
), scored AS (
    SELECT source_system_code, facility_id, customer_id, a, b,
           count(*) FILTER (x < 0) AS train_days, count(*) FILTER (x >= 0) AS test_days,
           avg(abs(a + b * x - y)) FILTER (x >= 0) AS mae
    FROM points JOIN lines USING (source_system_code, facility_id, customer_id)
    GROUP BY ALL
)
SELECT source_system_code, facility_id, customer_id, train_days, test_days,
       if(abs(b) < 1e-9, 0, b) AS slope, if(abs(a) < 1e-9, 0, a) AS level,
       if(abs(a + 6 * b) < 1e-9, 0, a + 6 * b) AS forecast_day_7, if(mae < 1e-9, 0, mae) AS test_mae
FROM scored
