WITH deliveries AS (
    FROM change_rows WHERE order_id IS NOT NULL AND op != 'D' AND status = 'Delivered'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1
)
SELECT supplier, period_start, count(*) AS deliveries, sum(is_late)::BIGINT AS late_deliveries,
       avg(is_late) AS late_rate
FROM (SELECT supplier, is_late,
             date_trunc('week', changed_at)::DATE - unnest([0, 7, 14, 21]) AS period_start
      FROM deliveries)
WHERE supplier IS NOT NULL
GROUP BY ALL
