SELECT
    order_id, latest.customer_id, latest.order_date, latest.status, latest.canceled_at,
    load_date AS last_load_date,
    CASE
        WHEN exported.order_id IS NULL THEN 'inserted'
        WHEN latest.customer_id = exported.customer_id AND latest.order_date = exported.order_date
            AND latest.status IS NOT DISTINCT FROM exported.status
            AND latest.canceled_at IS NOT DISTINCT FROM exported.canceled_at THEN 'unchanged'
        ELSE 'updated'
    END AS change_type,
    exported.status AS original_status
FROM ledger_now latest LEFT JOIN order_header exported USING (order_id)
