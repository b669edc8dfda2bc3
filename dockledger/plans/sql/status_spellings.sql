SELECT raw_status, status,
       (status IN ('Delivered', 'Pending', 'In Transit', 'Delayed', 'Cancelled')) IS TRUE
           AS is_known,
       count(*) AS row_count
FROM order_rows
GROUP BY ALL
