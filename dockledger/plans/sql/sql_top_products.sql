SELECT product_id, category, count(order_id) AS total_orders, sum(quantity) AS total_units_sold,
       sum(cents) / 100 AS total_revenue
FROM kept_orders
GROUP BY ALL
ORDER BY total_revenue DESC, product_id NULLS FIRST, category NULLS FIRST
LIMIT 5
