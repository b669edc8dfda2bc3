SELECT grouping(order_year, category, warehouse, status)::INT AS rolled_up,
       order_year, category, warehouse, status,
       count(order_id) AS total_orders, sum(cents) / 100 AS total_revenue,
       avg(cents) / 100 AS avg_order_value, avg(is_late) AS late_rate,
       avg(delivery_variance) AS avg_variance
FROM kept_orders
GROUP BY CUBE (order_year, category, warehouse, status)
HAVING count(*) > 0
