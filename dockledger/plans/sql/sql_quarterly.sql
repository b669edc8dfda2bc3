SELECT order_year, order_quarter, count(order_id) AS total_orders,
       sum(cents) / 100 AS total_revenue,
       round(1000 * sum(on_time_flag) / count(*)) / 10 AS on_time_rate_pct
FROM kept_orders
GROUP BY ALL
ORDER BY order_year NULLS FIRST, order_quarter
