WITH paid_back AS (
    SELECT order_id FROM ledger WHERE status = 'canceled' AND refunds > 0 AND refunds >= coalesce(captured, 0)
),
marked AS (
    SELECT *, (payment_status IS NOT DISTINCT FROM 'captured') AND order_id IN (FROM paid_back) AS was_updated
    FROM raw_payments
)
SELECT * REPLACE (if(was_updated, 'refunded', payment_status) AS payment_status) FROM marked
