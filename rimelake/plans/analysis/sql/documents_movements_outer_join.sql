WITH sides AS (
    SELECT source_system_code, facility_id, document_type, internal_id, true AS is_header,
           NULL AS units, actual_rcpt_ship_date AS shipped_at
    FROM document_hdr
    UNION ALL
    SELECT source_system_code, facility_id, ref_type, hdr_internal_id, false, units, NULL
    FROM inventory_consolidated WHERE hdr_internal_id IS NOT NULL
)
SELECT source_system_code, facility_id, document_type, internal_id,
       CASE WHEN bool_and(is_header) THEN 'header_only' WHEN bool_or(is_header) THEN 'both'
            ELSE 'movement_only' END AS side,
       count(*) FILTER (is_header) AS header_rows, count(*) FILTER (NOT is_header) AS movement_rows,
       sum(units)::DECIMAL(28, 4) AS units, max(shipped_at) AS last_ship_date
FROM sides
WHERE document_type IN ('ORDER', 'RECEIPT')
GROUP BY 1, 2, 3, 4
