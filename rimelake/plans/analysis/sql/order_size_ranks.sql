SELECT source_system_code, facility_id, hdr_internal_id, sum(units)::DECIMAL(28, 4) AS units,
       rank() OVER by_size AS size_rank, dense_rank() OVER by_size AS size_dense_rank,
       row_number() OVER (PARTITION BY source_system_code, facility_id
                          ORDER BY sum(units) NULLS FIRST, hdr_internal_id) AS size_position
FROM inventory_consolidated
WHERE ref_type = 'ORDER' AND hdr_internal_id IS NOT NULL
GROUP BY 1, 2, 3
WINDOW by_size AS (PARTITION BY source_system_code, facility_id ORDER BY sum(units) NULLS FIRST)
