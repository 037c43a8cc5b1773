WITH used (column_name, status_value, order_id, words) AS (
    SELECT 'status', status, order_id, 'canceled' FROM raw_orders
    UNION ALL SELECT 'payment_status', payment_status, order_id, 'captured|authorized|failed' FROM raw_payments
),
matched AS (
    SELECT *, nullif(lower(regexp_extract(status_value, '(?i)^ *(' || words || ') *$', 1)), '') AS rule_word
    FROM used
)
SELECT
    column_name, status_value, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    CASE
        WHEN status_value IS NULL THEN 'missing'
        WHEN status_value = rule_word THEN 'exact'
        WHEN rule_word IS NOT NULL THEN 'variant'
        ELSE 'other'
    END AS verdict,
    rule_word
FROM matched GROUP BY ALL
