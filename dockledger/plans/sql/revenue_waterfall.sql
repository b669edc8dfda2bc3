WITH sales AS (
    SELECT [product_id] AS product, date_trunc('month', order_date) AS day, sum(cents) AS cents
    FROM kept_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT strftime(day, '%Y-%m') AS month,
       coalesce(sum(earlier), 0) / 100 AS opening_revenue,
       sum(IF(earlier IS NULL, cents, 0)) / 100 AS new_revenue,
       sum(IF(cents > earlier, cents - earlier, 0)) / 100 AS growth,
       sum(IF(cents < earlier, cents - earlier, 0)) / 100 AS decline,
       sum(IF(cents IS NULL, -earlier, 0)) / 100 AS lost_revenue,
       sum(cents) / 100 AS closing_revenue
FROM sales
FULL JOIN (SELECT product, day + INTERVAL 1 MONTH AS day, cents AS earlier FROM sales)
    USING (product, day)
GROUP BY day
HAVING count(cents) > 0
