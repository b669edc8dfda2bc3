SELECT product_id, category, stock_on_hand, reorder_level, unit_cost, last_restocked,
       below_reorder, inventory_value, snapshot_date, row_id
FROM snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id)
