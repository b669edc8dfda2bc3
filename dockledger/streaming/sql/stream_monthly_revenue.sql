SELECT order_yearmonth AS month, count(order_id) AS total_orders, sum(cents) / 100 AS total_revenue,
       avg(cents) / 100 AS avg_order_value, sum(is_late)::BIGINT AS late_orders
FROM kept_orders
GROUP BY ALL
