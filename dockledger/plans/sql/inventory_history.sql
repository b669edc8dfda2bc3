SELECT product_id, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS valid_to,
       category, reorder_level, unit_cost, valid_to IS NULL AS is_current
FROM (
    FROM snapshots
    WINDOW counts AS (PARTITION BY product_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER counts = 1
         OR category IS DISTINCT FROM lag(category) OVER counts
         OR reorder_level IS DISTINCT FROM lag(reorder_level) OVER counts
         OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER counts
)
