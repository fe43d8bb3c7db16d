WITH sorted AS (
    SELECT *, count(*) OVER (PARTITION BY ref_type) AS movements,
           row_number() OVER (PARTITION BY ref_type ORDER BY units DESC, source_system_code, facility_id,
                              customer_id, item_id, actual_rcpt_ship_date) AS pos
    FROM inventory_consolidated WHERE units IS NOT NULL
), ends AS (
    SELECT *, 'head' AS list_end, pos AS place FROM sorted
    UNION ALL
    SELECT *, 'tail', movements - pos + 1 FROM sorted
)
SELECT ref_type, list_end, place::INTEGER AS place, source_system_code, facility_id, customer_id, item_id,
       actual_rcpt_ship_date, units
FROM ends WHERE place <= 5
