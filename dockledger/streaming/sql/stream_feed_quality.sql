SELECT received_at::DATE AS received_on, count(DISTINCT source_file) AS files,
       count(*) AS row_count,
       count(*) FILTER (NOT is_usable) AS unusable_rows,
       count(*) - count(order_id) AS missing_ids,
       count(*) - count(raw_contact_email) AS missing_emails,
       count(*) FILTER (received_at::DATE > order_date + 30) AS late_rows
FROM order_rows
GROUP BY ALL
