SELECT product_id, category, stock_on_hand, reorder_level,
       reorder_level - stock_on_hand AS shortfall, inventory_value, last_restocked
FROM inventory_rows
WHERE shortfall > 0
ORDER BY shortfall DESC, row_id
