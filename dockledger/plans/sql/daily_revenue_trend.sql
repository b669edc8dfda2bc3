WITH days AS (
    SELECT category, order_date, sum(cents) AS cents
    FROM kept_orders WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT d.category, d.order_date, d.cents / 100 AS daily_revenue,
       sum(e.cents) FILTER (d.order_date - e.order_date < 28) / 2800 AS avg_28d,
       sum(e.cents) FILTER (year(d.order_date) = year(e.order_date)) / 100 AS ytd_revenue,
       sum(e.cents) FILTER (d.order_date - e.order_date = 364) / 100 AS year_ago_revenue
FROM days d JOIN days e ON d.category = e.category AND e.order_date <= d.order_date
GROUP BY ALL
