SELECT row_id, order_id, product_id, o.category, o.unit_price,
       c.category AS catalog_category, c.unit_price AS catalog_price,
       CASE WHEN c.product_id IS NULL THEN 'unknown_product'
            WHEN o.category IS NULL OR o.category != c.category THEN 'category'
            WHEN o.unit_price != c.unit_price THEN 'price'
       END AS problem
FROM kept_orders o LEFT JOIN product_catalog c USING (product_id)
WHERE problem IS NOT NULL
