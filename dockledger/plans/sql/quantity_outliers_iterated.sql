WITH RECURSIVE passes(number, threshold) AS (
    SELECT 0, 'inf'::DOUBLE
    UNION ALL
    SELECT number + 1, avg(quantity) + 3 * stddev_samp(quantity) AS lowered
    FROM passes JOIN kept_orders ON quantity <= threshold
    GROUP BY number
    HAVING max(quantity) > lowered AND max(quantity) > min(quantity)
)
SELECT row_id, order_id, quantity, min(number) AS flag_round, max(threshold) AS threshold
FROM kept_orders JOIN passes ON quantity > threshold
GROUP BY ALL
