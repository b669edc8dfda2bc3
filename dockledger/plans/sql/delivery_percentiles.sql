SELECT supplier, warehouse, order_rows,
       sorted[(50 * order_rows + 99) // 100] AS p50,
       sorted[(90 * order_rows + 99) // 100] AS p90,
       sorted[(99 * order_rows + 99) // 100] AS p99,
       sorted[order_rows] AS max_variance, anomaly_rows
FROM (
    SELECT supplier, warehouse, count(*) AS order_rows,
           list_sort(list(delivery_variance)) AS sorted,
           count(*) FILTER (delivery_variance > 7) AS anomaly_rows
    FROM kept_orders
    WHERE supplier IS NOT NULL AND warehouse IS NOT NULL AND delivery_variance IS NOT NULL
    GROUP BY ALL
)
