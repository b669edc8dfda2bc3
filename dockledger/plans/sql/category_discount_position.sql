SELECT category, sum(cents) / 100 AS total_revenue,
       rank() OVER (ORDER BY sum(cents) DESC)::INT AS revenue_rank,
       sum(cents) / nullif(sum(sum(cents)) OVER (), 0) AS revenue_share,
       avg(discount) AS avg_discount,
       (SELECT avg(discount) FROM kept_orders) AS overall_avg_discount,
       sum(quantity * unit_price * discount) AS discount_given
FROM kept_orders
GROUP BY category
