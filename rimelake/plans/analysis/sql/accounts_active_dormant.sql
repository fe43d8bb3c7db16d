SELECT c.*, (
    SELECT CASE WHEN bool_or(ref_type IN ('ORDER', 'RECEIPT')) THEN 'moving' WHEN count(*) > 0 THEN 'holding'
                ELSE 'dormant' END
    FROM inventory_consolidated m
    WHERE m.source_system_code = c.source_system_code AND m.facility_id = c.facility_id
      AND m.customer_id = c.customer_id) AS activity
FROM customerinfo c
WHERE customer_id <> '-'
