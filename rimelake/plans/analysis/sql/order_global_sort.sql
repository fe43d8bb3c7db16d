SELECT row_number() OVER (ORDER BY sum(gross_weight) DESC NULLS LAST, source_system_code, facility_id, hdr_internal_id)
           AS sort_pos,
       source_system_code, facility_id, hdr_internal_id, sum(gross_weight)::DECIMAL(28, 4) AS gross_weight
FROM inventory_consolidated
WHERE ref_type = 'ORDER' AND hdr_internal_id IS NOT NULL
GROUP BY source_system_code, facility_id, hdr_internal_id
