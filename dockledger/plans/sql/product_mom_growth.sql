SELECT product_id, month, cents / 100 AS monthly_revenue, prev_month,
       previous / 100 AS prev_month_revenue,
       round(10000 * (cents - previous) / nullif(previous, 0)) / 100 AS mom_growth_pct
FROM (
    SELECT product_id, order_yearmonth AS month, sum(cents) AS cents,
           lag(order_yearmonth) OVER history AS prev_month, lag(sum(cents)) OVER history AS previous
    FROM kept_orders WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_id, order_yearmonth
    WINDOW history AS (PARTITION BY product_id ORDER BY order_yearmonth)
)
