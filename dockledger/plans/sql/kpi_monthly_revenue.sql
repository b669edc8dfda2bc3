SELECT order_yearmonth, sum(cents) / 100 AS total_revenue, count(order_id) AS total_orders,
       round_even(sum(cents) / 100 / count(*) * 100, 0) / 100 AS avg_order_value
FROM kept_orders
WHERE order_yearmonth IS NOT NULL
GROUP BY ALL
ORDER BY order_yearmonth
