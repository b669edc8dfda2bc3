SELECT product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(*)::INT AS snapshots, max(reorder_level - stock_on_hand) AS max_shortfall,
       last(next_date ORDER BY snapshot_date) AS ended_on
FROM (
    SELECT *, sum(1 - below_reorder) OVER counts AS spell,
           lead(snapshot_date) OVER counts AS next_date
    FROM snapshots
    WINDOW counts AS (PARTITION BY product_id ORDER BY snapshot_date)
)
WHERE below_reorder = 1
GROUP BY product_id, spell
