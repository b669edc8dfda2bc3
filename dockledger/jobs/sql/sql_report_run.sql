WITH report_rows(report, cents) AS (
    SELECT 'sql_monthly_revenue', sum(cents) FROM kept_orders GROUP BY order_yearmonth
    UNION ALL SELECT 'sql_mom_growth', sum(cents) FROM kept_orders GROUP BY order_yearmonth
    UNION ALL SELECT 'sql_category_kpi', sum(cents) FROM kept_orders GROUP BY category
    UNION ALL SELECT 'sql_supplier_kpi', sum(cents) FROM kept_orders GROUP BY supplier
    UNION ALL SELECT 'sql_warehouse_kpi', sum(cents) FROM kept_orders GROUP BY warehouse
    UNION ALL SELECT 'sql_status_breakdown', sum(cents) FROM kept_orders GROUP BY status
    UNION ALL SELECT 'sql_quarterly', sum(cents) FROM kept_orders GROUP BY order_year, order_quarter
    UNION ALL SELECT 'sql_inventory_risk', value_cents FROM inventory_rows WHERE below_reorder = 1
    UNION ALL (SELECT 'sql_anomalies', cents FROM kept_orders WHERE delivery_variance > 7
               ORDER BY delivery_variance DESC, row_id LIMIT 20)
    UNION ALL (SELECT 'sql_top_products', sum(cents) FROM kept_orders GROUP BY product_id, category
               ORDER BY sum(cents) DESC LIMIT 5)
),
widths(report, column_count) AS (
    VALUES ('sql_monthly_revenue', 4), ('sql_mom_growth', 4), ('sql_category_kpi', 5),
           ('sql_supplier_kpi', 5), ('sql_warehouse_kpi', 5), ('sql_status_breakdown', 4),
           ('sql_quarterly', 5), ('sql_inventory_risk', 7), ('sql_anomalies', 10),
           ('sql_top_products', 5)
)
SELECT report, count(report_rows.report) AS row_count, column_count,
       coalesce(sum(cents), 0) / 100 AS amount
FROM widths LEFT JOIN report_rows USING (report)
GROUP BY ALL
