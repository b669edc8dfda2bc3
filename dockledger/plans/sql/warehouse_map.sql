WITH listed AS (
    SELECT warehouse, territory, latitude, longitude, count(row_id) AS order_rows,
           coalesce(sum(cents), 0) AS cents, avg(on_time_flag) AS on_time_rate
    FROM warehouse_sites LEFT JOIN kept_orders USING (warehouse)
    GROUP BY ALL
)
SELECT warehouse, territory, latitude, longitude, order_rows, cents / 100 AS total_revenue,
       on_time_rate,
       cents / (SELECT nullif(sum(cents), 0) FROM listed WHERE territory = site.territory)
           AS territory_share
FROM listed site
UNION ALL
SELECT NULL, NULL, NULL, NULL, count(*), sum(cents) / 100, avg(on_time_flag), NULL
FROM kept_orders ANTI JOIN warehouse_sites USING (warehouse)
HAVING count(*) > 0
