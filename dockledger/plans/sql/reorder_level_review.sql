WITH demand AS (
    SELECT product_id, dayofyear(order_date) AS day, sum(quantity) AS units,
           sum(actual_delivery_days) FILTER (actual_delivery_days > 0) AS waited,
           count(*) FILTER (actual_delivery_days > 0) AS deliveries
    FROM kept_orders
    WHERE order_year = 2024 AND quantity > 0 AND is_quantity_outlier = 0
      AND status IS DISTINCT FROM 'Cancelled'
    GROUP BY ALL
)
SELECT product_id, reorder_level, avg(coalesce(units, 0)) AS daily_mean,
       stddev_samp(coalesce(units, 0)) AS daily_std, sum(waited) / sum(deliveries) AS lead_days,
       daily_mean * lead_days + 1.65 * daily_std * sqrt(lead_days) AS suggested_level
FROM (SELECT product_id, reorder_level, unnest(range(1, 367)) AS day FROM stock_records)
LEFT JOIN demand USING (product_id, day)
GROUP BY product_id, reorder_level
