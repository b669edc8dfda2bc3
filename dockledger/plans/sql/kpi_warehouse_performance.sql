SELECT warehouse, sum(cents) / 100 AS total_revenue, count(order_id) AS total_orders,
       round_even(sum(on_time_flag) / count(*) * 1000, 0) / 1000 AS on_time_rate
FROM kept_orders
WHERE warehouse IS NOT NULL
GROUP BY ALL
ORDER BY warehouse
