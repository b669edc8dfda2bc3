WITH closings AS (
    SELECT order_id, min(changed_at)::DATE AS closed_on
    FROM change_rows WHERE op = 'D' OR status IN ('Delivered', 'Cancelled') GROUP BY order_id
)
SELECT order_id, supplier, order_date + promised_delivery_days + 7 AS deadline, closed_on
FROM kept_orders LEFT JOIN closings USING (order_id)
WHERE order_id IS NOT NULL AND status IN ('Pending', 'In Transit', 'Delayed')
  AND deadline < (SELECT max(changed_at)::DATE FROM order_changes)
  AND (closed_on IS NULL OR closed_on > deadline)
