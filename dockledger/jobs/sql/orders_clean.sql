SELECT row_id,
       order_id, product_id, category, supplier, warehouse, quantity, unit_price, discount,
       order_date, promised_delivery_days, actual_delivery_days, status, contact_email,
       is_quantity_outlier, revenue, delivery_variance, is_late, on_time_flag,
       order_year, order_month, order_quarter, order_month_name, order_yearmonth
FROM kept_orders
