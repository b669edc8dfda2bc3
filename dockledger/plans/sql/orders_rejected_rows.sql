SELECT row_id, source_file, order_id,
       CASE WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN unit_price IS NULL THEN 'bad_unit_price'
            ELSE 'duplicate'
       END AS reason,
       min(row_id) FILTER (is_usable) OVER (PARTITION BY order_id) AS kept_row_id
FROM order_rows
QUALIFY row_id IS DISTINCT FROM kept_row_id
