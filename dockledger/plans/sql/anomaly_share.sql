SELECT count(*) AS order_rows, count(*) FILTER (delivery_variance > 7) AS anomaly_rows,
       100 * anomaly_rows / nullif(count(*), 0) AS anomaly_share_pct,
       coalesce(sum(cents) FILTER (delivery_variance > 7), 0) / 100 AS anomaly_revenue
FROM kept_orders
