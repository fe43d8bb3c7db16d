"""Customer KPIs: stock, shipments, receipts, occupancy, cuts, lead times and adjustments."""
