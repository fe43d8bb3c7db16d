WITH counted AS (
    SELECT * REPLACE (actual_rcpt_ship_date::DATE AS report_date),
           ref_type = 'STORAGE' AS stock, ref_type = 'ORDER' AS outbound, ref_type = 'RECEIPT' AS inbound,
           coalesce(receipt_pallet_count_calc, 0) + coalesce(mixed_pallet_count_calc, 0) AS pallets,
           coalesce(receipt_occupancy_count_calc, 0) + coalesce(mixed_occupancy_count_calc, 0) AS places
    FROM inventory_consolidated
    WHERE kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL
      AND ref_type IN ('STORAGE', 'ORDER', 'RECEIPT')
), measured AS (
    SELECT report_date, source_system_code, facility_id,
           if(grouping(customer_id) = 1, '-', nullif(customer_id, '-')) AS customer_id,
           coalesce(sum(units) FILTER (stock), 0)::DECIMAL(28, 4) AS current_units,
           coalesce(sum(net_weight) FILTER (stock), 0)::DECIMAL(28, 4) AS current_net_weight,
           coalesce(sum(gross_weight) FILTER (stock), 0)::DECIMAL(28, 4) AS current_gross_weight,
           coalesce(sum(volume) FILTER (stock), 0)::DECIMAL(28, 4) AS current_volume,
           round(coalesce(sum(pallets) FILTER (stock), 0))::BIGINT AS current_pallets,
           coalesce(sum(places) FILTER (stock), 0)::DECIMAL(28, 4) AS current_pallet_occupancy,
           count(DISTINCT item_id) FILTER (stock) AS item_count,
           count(DISTINCT whse_lot_number) FILTER (stock) AS whse_lot_count,
           coalesce(sum(units) FILTER (outbound), 0)::DECIMAL(28, 4) AS out_units,
           coalesce(sum(net_weight) FILTER (outbound), 0)::DECIMAL(28, 4) AS out_net_weight,
           coalesce(sum(gross_weight) FILTER (outbound), 0)::DECIMAL(28, 4) AS out_gross_weight,
           coalesce(sum(catch_weight) FILTER (outbound), 0)::DECIMAL(28, 4) AS out_catch_weight,
           coalesce(sum(volume) FILTER (outbound), 0)::DECIMAL(28, 4) AS out_volume,
           count(DISTINCT hdr_internal_id) FILTER (outbound) AS out_total_orders,
           round(coalesce(sum(pallets) FILTER (outbound), 0))::BIGINT AS out_pallets,
           coalesce(sum(units) FILTER (inbound), 0)::DECIMAL(28, 4) AS in_units,
           coalesce(sum(net_weight) FILTER (inbound), 0)::DECIMAL(28, 4) AS in_net_weight,
           coalesce(sum(gross_weight) FILTER (inbound), 0)::DECIMAL(28, 4) AS in_gross_weight,
           coalesce(sum(catch_weight) FILTER (inbound), 0)::DECIMAL(28, 4) AS in_catch_weight,
           coalesce(sum(volume) FILTER (inbound), 0)::DECIMAL(28, 4) AS in_volume,
           count(DISTINCT hdr_internal_id) FILTER (inbound) AS in_total_receipts,
           round(coalesce(sum(pallets) FILTER (inbound), 0))::BIGINT AS in_pallets
    FROM counted
    GROUP BY report_date, source_system_code, facility_id, ROLLUP (customer_id)
), listed AS (
    SELECT DISTINCT source_system_code, facility_id, customer_id, coalesce(sap_customer_id, '-') AS sap_customer_id
    FROM customerinfo
), capacity AS (
    SELECT source_system_code, facility_id, max(pallet_capacity) AS current_pallet_capacity
    FROM facilityinfo GROUP BY ALL
)
SELECT report_date, source_system_code, facility_id, customer_id, sap_customer_id,
       measured.* EXCLUDE (report_date, source_system_code, facility_id, customer_id), current_pallet_capacity
FROM measured
JOIN listed USING (source_system_code, facility_id, customer_id)
LEFT JOIN capacity USING (source_system_code, facility_id)
