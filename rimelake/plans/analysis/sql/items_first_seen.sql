WITH items AS (
    SELECT source_system_code, facility_id, coalesce(customer_id, '-') AS customer_id, item_id,
           min(actual_rcpt_ship_date) AS first_seen,
           first(ref_type ORDER BY actual_rcpt_ship_date, ref_type NULLS LAST) AS first_ref_type,
           count(*) AS occurrences
    FROM inventory_consolidated WHERE item_id IS NOT NULL AND actual_rcpt_ship_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (occurrences),
       row_number() OVER (PARTITION BY source_system_code, facility_id, customer_id ORDER BY first_seen, item_id)
           AS seen_order,
       occurrences
FROM items
