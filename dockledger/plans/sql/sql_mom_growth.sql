SELECT month, cents / 100 AS monthly_revenue, previous / 100 AS prev_month_revenue,
       round(10000 * (cents - previous) / nullif(previous, 0)) / 100 AS mom_growth_pct
FROM (
    SELECT order_yearmonth AS month, sum(cents) AS cents,
           lag(sum(cents)) OVER (ORDER BY order_yearmonth) AS previous
    FROM kept_orders GROUP BY order_yearmonth
)
ORDER BY month
