SELECT supplier, sum(cents) / 100 AS total_revenue, count(order_id) AS total_orders,
       round_even(sum(delivery_variance) / count(delivery_variance) * 1000, 0) / 1000
           AS avg_delivery_variance,
       round_even(sum(is_late) / count(*) * 1000, 0) / 1000 AS late_delivery_rate
FROM kept_orders
WHERE supplier IS NOT NULL
GROUP BY ALL
ORDER BY supplier
