SELECT order_id, product_id, category, supplier, warehouse, quantity, unit_price, discount,
       order_date, promised_delivery_days, actual_delivery_days, status, contact_email,
       revenue, delivery_variance, is_late, change_id
FROM current_orders
