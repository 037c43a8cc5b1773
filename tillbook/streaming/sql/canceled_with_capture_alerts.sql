SELECT DISTINCT order_id, payment_id, amount
FROM (FROM raw_payments UNION ALL BY NAME FROM incr_payments)
WHERE payment_status = 'captured' AND order_id IN (
    SELECT order_id FROM (FROM raw_orders UNION ALL BY NAME FROM incr_orders) WHERE status = 'canceled'
)
