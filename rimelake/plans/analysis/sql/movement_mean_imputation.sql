SELECT source_system_code, facility_id, coalesce(customer_id, '-') AS customer_id, coalesce(item_id, '-') AS item_id,
       ref_type, actual_rcpt_ship_date, coalesce(units, 0)::DECIMAL(18, 4) AS units,
       coalesce(m.gross_weight::DOUBLE, avg(m.gross_weight) OVER ()) AS gross_weight,
       m.gross_weight IS NULL AS was_imputed
FROM inventory_consolidated m
