SELECT product_id, count(*) AS order_rows, sum(quantity) AS units_sold,
       sum(cents) / 100 AS total_revenue, cost AS unit_cost, units_sold * cost AS total_cost,
       total_revenue - total_cost AS margin, margin / nullif(total_revenue, 0) AS margin_rate
FROM kept_orders
LEFT JOIN (SELECT product_id, unit_cost AS cost FROM stock_records) USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, cost
