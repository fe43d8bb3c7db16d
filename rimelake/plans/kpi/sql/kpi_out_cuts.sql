WITH lines AS (
    SELECT source_system_code, facility_id, hdr_internal_id, internal_id, avg(cut_units) AS cut
    FROM document_dtl SEMI JOIN {{shipped_headers}} USING (source_system_code, facility_id, hdr_internal_id)
    WHERE document_type = 'ORDER' AND cut_units > 0
    GROUP BY ALL
)
SELECT report_date, source_system_code, facility_id, customer_id, sum(cut) AS out_cut_units
FROM {{order_days}} JOIN lines USING (source_system_code, facility_id, hdr_internal_id)
GROUP BY ALL
