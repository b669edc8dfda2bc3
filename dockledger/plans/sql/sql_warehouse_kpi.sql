SELECT warehouse, count(order_id) AS total_orders, sum(cents) / 100 AS total_revenue,
       round(1000 * sum(on_time_flag) / count(*)) / 10 AS on_time_rate_pct,
       round(100 * sum(delivery_variance) / count(delivery_variance)) / 100
           AS avg_delivery_variance_days
FROM kept_orders
GROUP BY ALL
ORDER BY total_revenue DESC, warehouse NULLS FIRST
