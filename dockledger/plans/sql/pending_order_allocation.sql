SELECT row_id, order_id, product_id, quantity, count(*) OVER queue AS queue_position,
       least(quantity, greatest(coalesce(stock, 0) - (sum(quantity) OVER queue - quantity), 0))
           AS allocated,
       quantity - allocated AS backordered
FROM kept_orders
LEFT JOIN (SELECT product_id, stock_on_hand AS stock FROM stock_records) USING (product_id)
WHERE status = 'Pending' AND quantity > 0 AND product_id IS NOT NULL
WINDOW queue AS (PARTITION BY product_id ORDER BY order_date NULLS LAST, row_id)
