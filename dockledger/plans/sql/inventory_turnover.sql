WITH periods AS (
    SELECT product_id, snapshot_date AS period_start, lead(snapshot_date) OVER counts AS period_end,
           stock_on_hand AS opening_stock, lead(stock_on_hand) OVER counts AS closing_stock, unit_cost
    FROM snapshots WHERE stock_on_hand IS NOT NULL
    WINDOW counts AS (PARTITION BY product_id ORDER BY snapshot_date)
), sold AS (
    SELECT p.*, coalesce(sum(o.quantity::DECIMAL(38, 12)), 0)::DOUBLE AS units_sold
    FROM periods p
    LEFT JOIN (FROM kept_orders WHERE status IS DISTINCT FROM 'Cancelled') o
        ON o.product_id = p.product_id AND o.order_date >= period_start AND o.order_date < period_end
    WHERE period_end IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, period_start, period_end, opening_stock, closing_stock, units_sold,
       closing_stock - opening_stock + units_sold AS implied_receipts,
       units_sold * unit_cost AS cost_of_goods,
       IF(opening_stock + closing_stock > 0,
          units_sold / ((opening_stock + closing_stock) / 2) * 365 / (period_end - period_start),
          NULL) AS annual_turns
FROM sold
