WITH marked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_id, amount, payment_date, payment_method) > 1
            AND amount IS NOT NULL AND payment_date IS NOT NULL AND payment_method IS NOT NULL AS is_surplus
    FROM capture
)
SELECT
    order_id, count(*) AS capture_count, sum(amount) AS total_captured,
    count(*) FILTER (is_surplus) AS surplus_count,
    coalesce(sum(amount) FILTER (is_surplus), 0) AS surplus_amount,
    if(bool_or(is_surplus), 'suspected_duplicate', 'instalments') AS verdict
FROM marked GROUP BY order_id HAVING count(*) > 1
