WITH punctual AS (
    SELECT * FROM inventory_consolidated WHERE (report_date > actual_rcpt_ship_date::DATE) IS NOT TRUE
), first_load AS (
    WITH inventory_consolidated AS (SELECT * FROM punctual) SELECT * FROM {{kpi_pallet_occupancy}}
)
SELECT *, 1 AS load_no FROM first_load WHERE report_date NOT BETWEEN 20231106 AND 20231112
UNION ALL
SELECT *, 2 FROM {{kpi_pallet_occupancy}} WHERE report_date BETWEEN 20231106 AND 20231112
