FROM (
    SELECT row_id, order_id, product_id, quantity, count(*) OVER product AS product_orders,
           avg(quantity) OVER product AS mean_quantity,
           stddev_samp(quantity) OVER product AS std_quantity
    FROM kept_orders WHERE product_id IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
)
WHERE quantity > mean_quantity + 3 * std_quantity AND std_quantity > 0
