WITH months AS (
    SELECT supplier, date_trunc('month', order_date) AS day, count(*) AS order_rows,
           sum(is_late)::BIGINT AS late_orders
    FROM kept_orders WHERE supplier IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT m.supplier, strftime(m.day, '%Y-%m') AS month, m.order_rows, m.late_orders,
       m.late_orders / m.order_rows AS late_rate,
       sum(e.late_orders) / sum(e.order_rows) AS late_rate_3m,
       rank() OVER (PARTITION BY m.day ORDER BY late_rate_3m DESC)::INT AS month_rank
FROM months m
JOIN months e ON m.supplier = e.supplier AND e.day BETWEEN m.day - INTERVAL 2 MONTH AND m.day
GROUP BY m.supplier, m.day, m.order_rows, m.late_orders
