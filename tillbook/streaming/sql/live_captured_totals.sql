SELECT
    order_id, count(*) AS capture_count, sum(amount) AS total_captured,
    min(payment_date) AS first_capture_date, max(payment_date) AS last_capture_date
FROM capture GROUP BY ALL
