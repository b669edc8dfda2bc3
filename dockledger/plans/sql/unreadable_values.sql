SELECT feed AS source_table, column_name, raw_text, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT feed, coalesce(row_id, change_id) AS id,
           unnest(['quantity', 'unit_price', 'discount', 'order_date', 'promised_delivery_days',
                   'actual_delivery_days']) AS column_name,
           unnest([raw_quantity, raw_unit_price, raw_discount, raw_order_date,
                   raw_promised_delivery_days, raw_actual_delivery_days]) AS raw_text,
           unnest([quantity, unit_price, discount, year(order_date), promised_delivery_days,
                   actual_delivery_days]) AS reading
    FROM typed_rows WHERE feed IN ('raw_orders', 'order_changes')
)
WHERE raw_text IS NOT NULL AND reading IS NULL
GROUP BY ALL
