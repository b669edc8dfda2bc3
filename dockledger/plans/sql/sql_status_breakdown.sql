SELECT status, count(order_id) AS order_count, sum(cents) / 100 AS total_revenue,
       round(sum(cents) / count(*)) / 100 AS avg_revenue
FROM kept_orders
GROUP BY ALL
ORDER BY total_revenue DESC, status NULLS FIRST
