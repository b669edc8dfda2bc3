SELECT order_id, delivery_variance AS worst_variance, supplier, warehouse
FROM (FROM order_rows UNION ALL FROM change_rows)
WHERE order_id IS NOT NULL AND delivery_variance > 7
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY delivery_variance DESC, row_id NULLS LAST, change_id) = 1
