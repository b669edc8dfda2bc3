SELECT supplier, count(order_id) AS total_orders, sum(cents) / 100 AS total_revenue,
       round(100 * sum(delivery_variance) / count(delivery_variance)) / 100
           AS avg_delivery_variance_days,
       round(1000 * sum(is_late) / count(*)) / 10 AS late_delivery_rate_pct
FROM kept_orders
GROUP BY ALL
ORDER BY late_delivery_rate_pct DESC, supplier NULLS FIRST
