SELECT category, count(order_id) AS total_orders, sum(cents) / 100 AS total_revenue,
       round((1000 * sum(discount::DECIMAL(30, 12)))::TEXT::DOUBLE / count(*)) / 10
           AS avg_discount_pct,
       round(1000 * sum(on_time_flag) / count(*)) / 10 AS on_time_rate_pct
FROM kept_orders
GROUP BY ALL
ORDER BY total_revenue DESC, category NULLS FIRST
