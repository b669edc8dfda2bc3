SELECT o.category,
       CASE WHEN s.stock_on_hand < s.reorder_level THEN 'below'
            WHEN s.stock_on_hand >= s.reorder_level THEN 'sufficient'
            ELSE 'unknown'
       END AS stock_state,
       count(*) AS order_rows, sum(o.is_late)::BIGINT AS late_orders, avg(o.is_late) AS late_rate,
       avg(o.delivery_variance) AS avg_variance
FROM kept_orders o
ASOF LEFT JOIN snapshots s ON o.product_id = s.product_id AND o.order_date >= s.snapshot_date
GROUP BY ALL
