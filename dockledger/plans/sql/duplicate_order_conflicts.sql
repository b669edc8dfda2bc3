SELECT order_id, count(*) AS copies,
       count(DISTINCT row(product_id, category, supplier, warehouse, quantity, unit_price, discount,
                          order_date, promised_delivery_days, actual_delivery_days, status,
                          contact_email)) AS versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       first(revenue ORDER BY row_id) AS first_revenue,
       last(revenue ORDER BY row_id) AS last_revenue,
       first(status ORDER BY row_id) AS first_status, last(status ORDER BY row_id) AS last_status
FROM order_rows
WHERE is_usable AND order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
