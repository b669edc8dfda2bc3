SELECT row_id, product_id, category, stock_on_hand, reorder_level, unit_cost, last_restocked,
       below_reorder, inventory_value
FROM inventory_rows
