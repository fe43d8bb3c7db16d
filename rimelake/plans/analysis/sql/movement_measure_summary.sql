SELECT measure, count(amount) AS filled, count(*) - count(amount) AS null_count, avg(amount) AS mean,
       stddev_samp(amount) AS stddev, min(amount) AS min_value, max(amount) AS max_value
FROM inventory_consolidated
UNPIVOT INCLUDE NULLS (amount FOR measure IN (
    units, net_weight, gross_weight, catch_weight, volume, receipt_pallet_count_calc, mixed_pallet_count_calc,
    receipt_occupancy_count_calc, mixed_occupancy_count_calc, billing_occupancy_count_calc, lpn_count_calc,
    legacy_receipt_case_pick_calc, legacy_billing_case_pick_calc))
GROUP BY measure
