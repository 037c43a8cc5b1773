WITH lagged AS (
    SELECT
        order_month, date_diff('month', order_date, refund_date)::INT AS lag_months,
        count(*) AS refund_count, sum(amount) AS refund_amount
    FROM sale JOIN raw_refunds USING (order_id)
    WHERE refund_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
),
month AS (SELECT order_month, sum(gross) AS gross FROM sale GROUP BY ALL)
SELECT
    lagged.*,
    sum(refund_amount) OVER (PARTITION BY order_month ORDER BY lag_months) AS cumulative_amount,
    cumulative_amount / nullif(gross, 0) AS cumulative_share
FROM lagged JOIN month USING (order_month)
