SELECT row_id, order_id, year(received_at)::INT AS load_year, product_id, order_date, status,
       revenue, delivery_variance
FROM order_rows
WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_year, row_id) = 1
