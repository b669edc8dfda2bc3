SELECT status, count(*) AS order_count, sum(cents) / 100 AS total_revenue
FROM current_orders
GROUP BY status
