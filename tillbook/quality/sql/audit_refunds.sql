SELECT
    order_id, customer_id, status AS order_status, canceled_at,
    coalesce(paid, 0) AS total_captured,
    coalesce(paid_back, 0) AS total_refunded,
    total_captured - total_refunded AS balance,
    if(balance > 0, 'refund_due', 'over_refunded') AS finding
FROM (SELECT order_id, sum(amount) AS paid FROM capture GROUP BY ALL)
FULL JOIN (SELECT order_id, sum(amount) AS paid_back FROM raw_refunds GROUP BY ALL) USING (order_id)
LEFT JOIN order_header USING (order_id)
WHERE (status = 'canceled' AND balance > 0) OR (total_refunded > 0 AND balance < 0)
