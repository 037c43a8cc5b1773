SELECT
    CASE
        WHEN order_date IS NULL THEN 'no_order'
        WHEN status IN ('canceled', 'delivered') THEN status
        ELSE 'other'
    END AS order_group,
    reason, count(*) AS refund_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(amount), 0) AS refund_amount
FROM raw_refunds LEFT JOIN order_header USING (order_id)
GROUP BY ALL
