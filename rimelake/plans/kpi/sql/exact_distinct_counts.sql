SELECT source_system_code, facility_id, period, count(*) AS movements,
       count(DISTINCT item_id) FILTER (ref_type = 'STORAGE') AS item_count,
       count(DISTINCT whse_lot_number) FILTER (ref_type = 'STORAGE') AS whse_lot_count,
       count(DISTINCT hdr_internal_id) FILTER (ref_type = 'ORDER') AS out_total_orders,
       count(DISTINCT hdr_internal_id) FILTER (ref_type = 'RECEIPT') AS in_total_receipts
FROM (SELECT *, unnest(['all', strftime(actual_rcpt_ship_date, '%Y-%m')]) AS period FROM inventory_consolidated)
WHERE kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL
  AND ref_type IN ('STORAGE', 'ORDER', 'RECEIPT')
GROUP BY ALL
