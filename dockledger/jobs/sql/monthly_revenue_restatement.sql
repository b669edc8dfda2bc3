WITH sides(month, was, had, remains, has) AS (
    SELECT order_yearmonth, 1, cents, 0, 0 FROM kept_orders WHERE order_id IS NOT NULL
    UNION ALL SELECT order_yearmonth, 0, 0, 1, cents FROM current_orders
)
SELECT month, sum(was)::BIGINT AS orders_before, sum(had) / 100 AS revenue_before,
       sum(remains)::BIGINT AS orders_after, sum(has) / 100 AS revenue_after,
       sum(has - had) / 100 AS revenue_change,
       orders_before != orders_after OR revenue_change != 0 AS is_restated
FROM sides
GROUP BY month
