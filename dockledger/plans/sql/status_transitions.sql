WITH entered AS (
    FROM (SELECT order_id, changed_at, change_id, IF(op = 'D', '(deleted)', status) AS state
          FROM change_rows)
    WHERE order_id IS NOT NULL AND state IS NOT NULL
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
),
moves AS (
    SELECT state AS from_status, lead(state) OVER life AS to_status,
           (epoch_us(lead(changed_at) OVER life) - epoch_us(changed_at)) / 3.6e9 AS waited
    FROM entered
    WINDOW life AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(waited) AS avg_hours,
       max(waited) AS max_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
