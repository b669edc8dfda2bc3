SELECT row_id, order_id, product_id, quantity, mean_quantity, std_quantity
FROM kept_orders
WHERE is_quantity_outlier = 1
