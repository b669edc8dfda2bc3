WITH bought AS (
    SELECT lower(trim(raw_contact_email, ' ')) AS buyer, order_date, row_id, is_late, cents
    FROM kept_orders WHERE trim(raw_contact_email, ' ') != '' AND order_date IS NOT NULL
), placed AS (
    SELECT buyer, cents, strftime(first(order_date) OVER earliest, '%Y-%m') AS cohort_month,
           first(is_late) OVER earliest AS first_order_late,
           date_diff('month', first(order_date) OVER earliest, order_date)::INT AS months_since
    FROM bought WINDOW earliest AS (PARTITION BY buyer ORDER BY order_date, row_id)
), cohorts AS (
    SELECT cohort_month, first_order_late, count(DISTINCT buyer) AS cohort_buyers
    FROM placed GROUP BY ALL
)
SELECT cohort_month, first_order_late, months_since, cohort_buyers,
       count(DISTINCT buyer) AS active_buyers,
       count(DISTINCT buyer) / cohort_buyers AS retention_rate, sum(cents) / 100 AS total_revenue
FROM placed JOIN cohorts USING (cohort_month, first_order_late)
GROUP BY cohort_month, first_order_late, months_since, cohort_buyers
