WITH demand AS (
    SELECT product_id, max(order_date) AS last_order_date,
           sum(quantity::DECIMAL(38, 12)) FILTER (order_date >= '2024-10-03')::DOUBLE AS units
    FROM kept_orders WHERE order_date <= '2024-12-31' AND status IS DISTINCT FROM 'Cancelled'
    GROUP BY product_id
)
SELECT product_id, stock_on_hand, below_reorder, inventory_value, coalesce(units, 0) AS units_90d,
       CASE WHEN units > 0 AND stock_on_hand IS NOT NULL
            THEN greatest(stock_on_hand, 0)::DOUBLE * 90 / units
       END AS days_of_cover,
       last_order_date,
       coalesce(stock_on_hand, 0) > 0 AND coalesce(last_order_date < '2024-10-03', true) AS is_idle
FROM stock_records LEFT JOIN demand USING (product_id)
