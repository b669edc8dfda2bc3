SELECT status, count(order_id) AS order_count, sum(cents) / 100 AS total_revenue
FROM kept_orders
WHERE status IS NOT NULL
GROUP BY ALL
ORDER BY status
