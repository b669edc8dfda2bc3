WITH exports(export_name, place) AS (
    VALUES ('kpi_monthly_revenue', 1), ('kpi_category_performance', 2),
           ('kpi_supplier_performance', 3), ('kpi_warehouse_performance', 4),
           ('kpi_order_status', 5)
),
keyed AS (
    SELECT order_id, cents, unnest([1, 2, 3, 4, 5]) AS place,
           unnest([order_yearmonth, category, supplier, warehouse, status]) AS key
    FROM kept_orders
)
SELECT export_name, count(DISTINCT key) AS export_rows,
       count(order_id) FILTER (key IS NOT NULL) AS exported_orders,
       coalesce(sum(cents) FILTER (key IS NOT NULL), 0) / 100 AS exported_revenue,
       count(order_id) FILTER (key IS NULL) AS omitted_orders,
       coalesce(sum(cents) FILTER (key IS NULL), 0) / 100 AS omitted_revenue
FROM exports LEFT JOIN keyed USING (place)
GROUP BY ALL
