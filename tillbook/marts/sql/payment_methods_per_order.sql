SELECT
    order_id,
    string_agg(DISTINCT payment_method, ',' ORDER BY payment_method) AS payment_methods,
    sum(amount) AS total_captured
FROM capture GROUP BY ALL
