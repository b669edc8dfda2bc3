SELECT warehouse, order_year, q1 / 100 AS q1_revenue, q2 / 100 AS q2_revenue,
       q3 / 100 AS q3_revenue, q4 / 100 AS q4_revenue,
       CASE WHEN q1 + q2 + q3 > 0 THEN q4 / ((q1 + q2 + q3) / 3) END AS q4_ratio,
       q4 > q1 AND q4 > q2 AND q4 > q3 AS q4_is_best
FROM (
    SELECT warehouse, order_year,
           sum(IF(order_quarter = 1, cents, 0)) AS q1, sum(IF(order_quarter = 2, cents, 0)) AS q2,
           sum(IF(order_quarter = 3, cents, 0)) AS q3, sum(IF(order_quarter = 4, cents, 0)) AS q4
    FROM kept_orders WHERE warehouse IS NOT NULL AND order_year IS NOT NULL GROUP BY ALL
)
