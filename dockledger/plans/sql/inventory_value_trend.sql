SELECT snapshot_date, category, count(*) AS products,
       coalesce(sum(stock_on_hand), 0)::BIGINT AS total_units,
       coalesce(sum(value_cents), 0) / 100 AS total_value,
       count(*) - count(value_cents) AS unvalued_products,
       count(*) FILTER (stock_on_hand < reorder_level) AS below_reorder_products
FROM snapshots
GROUP BY ALL
