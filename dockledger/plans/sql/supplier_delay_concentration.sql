SELECT *, row_number() OVER worst_first::INT AS position,
       order_rows / sum(order_rows) OVER () AS order_share,
       late_orders / nullif(sum(late_orders) OVER (), 0) AS late_share,
       sum(late_orders) OVER worst_first / nullif(sum(late_orders) OVER (), 0)
           AS cumulative_late_share
FROM (
    SELECT supplier, count(*) AS order_rows, sum(is_late)::BIGINT AS late_orders,
           sum(IF(is_late = 1, delivery_variance, 0))::BIGINT AS days_late
    FROM kept_orders WHERE supplier IS NOT NULL GROUP BY supplier
)
WINDOW worst_first AS (ORDER BY late_orders DESC, supplier)
