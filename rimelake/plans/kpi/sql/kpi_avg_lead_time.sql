SELECT report_date, source_system_code, facility_id, customer_id,
       count(*) AS order_count, avg(lead_time) AS avg_lead_time
FROM {{order_lead_times}}
GROUP BY ALL
