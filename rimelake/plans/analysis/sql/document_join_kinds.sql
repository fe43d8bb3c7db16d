WITH pairs AS (
    SELECT coalesce(h.source_system_code, d.source_system_code) AS source_system_code,
           coalesce(h.facility_id, d.facility_id) AS facility_id, h.status, d.cut_units,
           h.internal_id IS NOT NULL AS has_header, d.internal_id IS NOT NULL AS has_line
    FROM document_hdr h FULL JOIN document_dtl d
      ON h.source_system_code = d.source_system_code AND h.facility_id = d.facility_id
     AND h.document_type = d.document_type AND h.internal_id = d.hdr_internal_id
), headers AS (
    SELECT source_system_code, facility_id, status, NULL AS cut_units, true AS has_header,
           EXISTS (SELECT 1 FROM document_dtl d
                   WHERE h.source_system_code = d.source_system_code AND h.facility_id = d.facility_id
                     AND h.document_type = d.document_type AND h.internal_id = d.hdr_internal_id) AS has_line
    FROM document_hdr h
), kinds AS (
    SELECT 'inner' AS join_kind, * FROM pairs WHERE has_header AND has_line
    UNION ALL SELECT 'left_outer', * FROM pairs WHERE has_header
    UNION ALL SELECT 'right_outer', * FROM pairs WHERE has_line
    UNION ALL SELECT 'full_outer', * FROM pairs
    UNION ALL SELECT if(has_line, 'left_semi', 'left_anti'), * FROM headers
)
SELECT join_kind, source_system_code, facility_id, count(*) AS row_count,
       count(*) FILTER (status = 'DISPATCHED') AS dispatched_rows,
       coalesce(sum(cut_units), 0)::DECIMAL(28, 4) AS cut_units
FROM kinds
GROUP BY 1, 2, 3
