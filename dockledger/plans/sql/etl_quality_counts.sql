SELECT count(*) AS orders_loaded,
       count(*) FILTER (NOT is_usable) AS unusable_dropped,
       count(*) FILTER (is_usable) - count(DISTINCT [order_id]) FILTER (is_usable)
           AS duplicates_removed,
       (SELECT count(*) FROM kept_orders) AS orders_kept,
       (SELECT count(*) FROM kept_orders WHERE is_quantity_outlier = 1) AS quantity_outliers,
       (SELECT count(*) FROM inventory_rows) AS inventory_loaded,
       (SELECT count(*) FROM inventory_rows WHERE below_reorder = 1) AS below_reorder_rows
FROM order_rows
