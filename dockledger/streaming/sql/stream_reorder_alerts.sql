SELECT product_id, max(snapshot_date) AS snapshot_date,
       last(stock_on_hand ORDER BY snapshot_date) AS stock_on_hand,
       last(reorder_level ORDER BY snapshot_date) AS reorder_level,
       last(reorder_level - stock_on_hand ORDER BY snapshot_date) AS shortfall,
       min(snapshot_date) AS below_since
FROM snapshots s
WHERE NOT EXISTS (
    FROM snapshots
    WHERE product_id = s.product_id AND snapshot_date >= s.snapshot_date AND below_reorder = 0
)
GROUP BY product_id
