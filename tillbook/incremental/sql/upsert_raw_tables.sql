WITH stored (table_name, as_of, load_date, id) AS (
    SELECT 'raw_orders', as_of, load_date, order_id FROM orders_then
    UNION ALL SELECT 'raw_order_items', as_of, load_date, order_item_id FROM order_items_then
    UNION ALL SELECT 'raw_payments', as_of, load_date, payment_id FROM payments_then
    UNION ALL SELECT 'raw_refunds', as_of, load_date, refund_id FROM refunds_then
)
SELECT
    table_name, as_of AS load_date,
    count(*) FILTER (is_incoming) AS rows_received,
    count(DISTINCT id) FILTER (is_new) AS ids_inserted,
    count(DISTINCT id) FILTER (is_incoming AND NOT is_new) AS ids_replaced,
    count(*) AS rows_after
FROM (
    SELECT *, load_date = as_of AS is_incoming, as_of = min(as_of) OVER (PARTITION BY table_name, id) AS is_new
    FROM stored
)
GROUP BY table_name, as_of HAVING rows_received > 0
