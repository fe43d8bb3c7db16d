SELECT source_system_code, facility_id, hdr_internal_id, count(*) AS postings,
       coalesce(list(units ORDER BY units) FILTER (units IS NOT NULL), []) AS unit_list,
       count(DISTINCT units) AS distinct_units, sum(units)::DECIMAL(28, 4) AS total_units, avg(units) AS avg_units
FROM inventory_transaction
WHERE hdr_internal_id IS NOT NULL
GROUP BY 1, 2, 3
