WITH shipped AS (
    SELECT actual_rcpt_ship_date::DATE AS report_date, source_system_code, facility_id, customer_id,
           coalesce(units, 0) AS units, mixed_pallet_count_calc IS NOT NULL AS is_mixed,
           coalesce(legacy_receipt_case_pick_calc, 0) AS receipt_picks,
           coalesce(legacy_billing_case_pick_calc, 0) AS billing_picks, coalesce(lpn_count_calc, 0) AS lpns,
           coalesce(receipt_pallet_count_calc, 0) + coalesce(mixed_pallet_count_calc, 0) AS pallets
    FROM inventory_consolidated
    WHERE ref_type = 'ORDER' AND kpi_exclude_flag IS NULL AND actual_rcpt_ship_date IS NOT NULL
), with_totals AS (
    SELECT * FROM shipped WHERE customer_id <> '-'
    UNION ALL
    SELECT * REPLACE ('-' AS customer_id) FROM shipped
)
SELECT report_date, source_system_code, facility_id, customer_id,
       sum(if(is_mixed, units, 0))::DECIMAL(28, 4) AS out_unit_pick_units,
       sum(receipt_picks)::DECIMAL(28, 4) AS out_receipt_case_pick_calc,
       sum(billing_picks)::DECIMAL(28, 4) AS out_billing_case_pick_calc,
       sum(billing_picks)::DECIMAL(28, 4) AS out_casepick_unit_qty,
       sum(if(billing_picks <> 0, pallets, 0))::DECIMAL(28, 4) AS out_casepick_pallets,
       (sum(units) - sum(billing_picks))::DECIMAL(28, 4) AS out_palpick_unit_qty,
       sum(if(billing_picks = 0, pallets, 0))::DECIMAL(28, 4) AS out_palpick_pallets,
       sum(lpns)::DECIMAL(28, 4) AS out_total_lpns,
       0::DECIMAL(28, 4) AS out_casepick_catch_qty, 0::DECIMAL(28, 4) AS out_casepick_gross_weight,
       0::DECIMAL(28, 4) AS out_palpick_catch_qty, 0::DECIMAL(28, 4) AS out_palpick_gross_weight
FROM with_totals
GROUP BY report_date, source_system_code, facility_id, customer_id
