SELECT order_yearmonth AS month, count(order_id) AS total_orders, sum(cents) / 100 AS total_revenue,
       round(sum(cents) / count(*)) / 100 AS avg_order_value
FROM kept_orders
GROUP BY ALL
ORDER BY month
