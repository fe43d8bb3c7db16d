SELECT source_system_code || '-' || facility_id AS site, customer_id AS account,
       hdr_internal_id::VARCHAR AS document_no, item_id, strftime(actual_rcpt_ship_date, '%Y-%m-%d') AS moved_on, units,
       (receipt_pallet_count_calc + mixed_pallet_count_calc)::DECIMAL(28, 4) AS pallets,
       (gross_weight - net_weight)::DECIMAL(28, 4) AS tare_weight
FROM inventory_consolidated
WHERE customer_id IS NOT NULL AND hdr_internal_id IS NOT NULL AND item_id IS NOT NULL
  AND actual_rcpt_ship_date IS NOT NULL AND units > 0
