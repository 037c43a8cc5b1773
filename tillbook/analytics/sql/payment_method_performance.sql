SELECT
    strftime(payment_date, '%Y-%m') AS payment_month, payment_method,
    count(*) AS attempts, count(DISTINCT order_id) AS order_count,
    count(*) FILTER (payment_status = 'captured') AS captured_count,
    count(*) FILTER (payment_status = 'authorized') AS authorized_count,
    count(*) FILTER (payment_status = 'failed') AS failed_count,
    coalesce(sum(amount) FILTER (payment_status = 'captured'), 0) AS captured_amount,
    captured_count / nullif(captured_count + failed_count, 0) AS capture_rate
FROM raw_payments GROUP BY payment_month, payment_method
