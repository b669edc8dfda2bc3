SELECT warehouse, status,
       CASE WHEN overdue IS NULL THEN 'unknown' WHEN overdue > 90 THEN '91+'
            WHEN overdue > 30 THEN '31-90' WHEN overdue > 7 THEN '8-30'
            WHEN overdue > 0 THEN '1-7' ELSE 'not_due'
       END AS age_band,
       count(*) AS open_orders, sum(quantity) AS open_units, sum(cents) / 100 AS open_revenue,
       min(order_date) AS oldest_order_date
FROM (SELECT *, DATE '2025-01-31' - (order_date + promised_delivery_days) AS overdue
      FROM current_orders)
WHERE status IN ('Pending', 'In Transit', 'Delayed')
GROUP BY ALL
