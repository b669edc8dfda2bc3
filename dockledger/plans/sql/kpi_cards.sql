SELECT sum(cents) / 100 AS total_revenue, count(order_id) AS total_orders,
       round(sum(cents) / count(*)) / 100 AS avg_order_value,
       round(1000 * sum(on_time_flag) / count(*)) / 10 AS on_time_rate_pct,
       round(1000 * sum(is_late) / count(*)) / 10 AS late_delivery_rate_pct,
       round(100 * sum(delivery_variance) / count(delivery_variance)) / 100
           AS avg_delivery_variance_days
FROM kept_orders
