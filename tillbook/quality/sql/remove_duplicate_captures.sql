WITH marked AS (
    SELECT
        *,
        payment_status IS NOT DISTINCT FROM 'captured'
            AND amount IS NOT NULL AND payment_date IS NOT NULL AND payment_method IS NOT NULL AS is_comparable,
        row_number() OVER (twins ORDER BY payment_id) AS place,
        count(*) OVER twins AS copies
    FROM raw_payments
    WINDOW twins AS (PARTITION BY order_id, amount, payment_date, payment_method, payment_status)
)
SELECT * EXCLUDE (is_comparable, place, copies), if(is_comparable, copies - 1, 0) AS removed_count
FROM marked WHERE place = 1 OR NOT is_comparable
