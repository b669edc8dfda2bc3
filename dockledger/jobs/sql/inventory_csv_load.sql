SELECT row_id AS line_id, source_file AS file_name,
       product_id, category, stock_on_hand, reorder_level, unit_cost, last_restocked,
       below_reorder, inventory_value
FROM derived_rows
WHERE feed = 'dropped_inventory' AND source_file IN (FROM accepted_files)
