WITH lines AS (
    SELECT d.source_system_code, d.facility_id, d.hdr_internal_id, d.internal_id, avg(d.cut_units) AS cut
    FROM document_dtl d
    JOIN {{amc_settings}} s
      ON s.key_nm = 'AMC_CUT_CODES' AND s.source_system_code = d.source_system_code AND s.value = d.cut_reason_code
     AND s.facility_id IN (d.facility_id, '-', '%') AND s.customer_id IN (d.customer_id, '-', '----', '/')
    WHERE d.document_type = 'ORDER' AND d.cut_units > 0
    GROUP BY ALL
)
SELECT report_date, source_system_code, facility_id, customer_id, sum(cut) AS total_amc_out_cut_units
FROM {{order_days}}
JOIN lines USING (source_system_code, facility_id, hdr_internal_id)
SEMI JOIN {{shipped_headers}} USING (source_system_code, facility_id, hdr_internal_id)
GROUP BY ALL
