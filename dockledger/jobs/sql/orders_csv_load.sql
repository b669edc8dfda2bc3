SELECT row_id AS line_id, source_file AS file_name,
       order_id, product_id, category, supplier, warehouse, quantity, unit_price, discount,
       order_date, promised_delivery_days, actual_delivery_days, status, contact_email,
       IF(quantity > avg(quantity) OVER () + 3 * nullif(stddev_samp(quantity) OVER (), 0), 1, 0)
           AS is_quantity_outlier,
       revenue, delivery_variance, is_late, order_yearmonth
FROM (
    FROM derived_rows
    WHERE feed = 'dropped_orders' AND source_file IN (FROM accepted_files) AND is_usable
    QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
)
