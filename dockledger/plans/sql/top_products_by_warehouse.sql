SELECT warehouse, order_year, order_quarter,
       row_number() OVER (peers ORDER BY sum(cents) DESC, product_id)::INT AS position,
       product_id, sum(quantity) AS total_units_sold, sum(cents) / 100 AS total_revenue,
       sum(cents) / nullif(sum(sum(cents)) OVER peers, 0) AS revenue_share
FROM kept_orders
WHERE warehouse IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY warehouse, order_year, order_quarter, product_id
WINDOW peers AS (PARTITION BY warehouse, order_year, order_quarter)
QUALIFY position <= 5
