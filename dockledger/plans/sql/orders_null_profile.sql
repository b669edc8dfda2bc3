FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (SELECT order_id, product_id, category, supplier, warehouse, quantity, unit_price,
                     order_date, promised_delivery_days, actual_delivery_days, status,
                     raw_contact_email AS contact_email
              FROM order_rows)
    ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
WHERE null_count > 0
