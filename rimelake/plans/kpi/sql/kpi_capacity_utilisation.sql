WITH stock AS (
    SELECT actual_rcpt_ship_date::DATE AS report_date, source_system_code, facility_id,
           sum(coalesce(receipt_occupancy_count_calc, 0) + coalesce(mixed_occupancy_count_calc, 0)) AS occupancy
    FROM inventory_consolidated
    WHERE ref_type = 'STORAGE' AND kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL
    GROUP BY 1, 2, 3
), capacity AS (
    SELECT source_system_code, facility_id, max(pallet_capacity) AS pallet_capacity FROM facilityinfo GROUP BY ALL
), racks AS (
    SELECT source_system_code, facility_id, sum(total_pp)::BIGINT AS racked_places
    FROM {{latest_deliveries}} GROUP BY ALL
)
SELECT report_date, source_system_code, facility_id, occupancy::DECIMAL(28, 4) AS occupancy, pallet_capacity,
       if(pallet_capacity > 0, occupancy::DOUBLE / pallet_capacity, NULL) AS utilisation, racked_places
FROM stock
LEFT JOIN capacity USING (source_system_code, facility_id)
LEFT JOIN racks USING (source_system_code, facility_id)
