WITH movement (cash_date, received, paid) AS (
    SELECT payment_date, amount, 0 FROM capture
    UNION ALL SELECT refund_date, 0, amount FROM raw_refunds
)
SELECT
    cash_date, sum(received) AS captured_amount, sum(paid) AS refunded_amount,
    sum(received) - sum(paid) AS net_cash,
    sum(sum(received) - sum(paid)) OVER (ORDER BY cash_date) AS running_balance
FROM movement WHERE cash_date IS NOT NULL AND received IS NOT NULL AND paid IS NOT NULL
GROUP BY cash_date
