SELECT order_id, product_id, supplier, warehouse, order_date, promised_delivery_days,
       actual_delivery_days, delivery_variance, status, revenue
FROM kept_orders
WHERE delivery_variance > 7
ORDER BY delivery_variance DESC, row_id
LIMIT 20
