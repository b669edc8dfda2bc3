WITH products AS (
    SELECT product_id, sum(cents) AS own, count(*) OVER best_first AS position,
           sum(own) OVER best_first AS through, sum(own) OVER () AS whole
    FROM kept_orders WHERE product_id IS NOT NULL GROUP BY product_id HAVING own > 0
    WINDOW best_first AS (ORDER BY sum(cents) DESC, product_id)
)
SELECT product_id, own / 100 AS total_revenue, position, through / whole AS cumulative_share,
       CASE WHEN (through - own) / whole < 0.8 THEN 'A'
            WHEN (through - own) / whole < 0.95 THEN 'B'
            ELSE 'C'
       END AS abc_class,
       inventory_value
FROM products LEFT JOIN stock_records USING (product_id)
