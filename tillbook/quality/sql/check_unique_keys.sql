WITH record (table_name, record_id, row_count, distinct_rows) AS (
    SELECT 'raw_customers', customer_id, count(*), count(DISTINCT r) FROM raw_customers r GROUP BY ALL
    UNION ALL SELECT 'raw_products', product_id, count(*), count(DISTINCT r) FROM raw_products r GROUP BY ALL
    UNION ALL SELECT 'raw_orders', order_id, count(*), count(DISTINCT r) FROM raw_orders r GROUP BY ALL
    UNION ALL SELECT 'raw_order_items', order_item_id, count(*), count(DISTINCT r) FROM raw_order_items r GROUP BY ALL
    UNION ALL SELECT 'raw_payments', payment_id, count(*), count(DISTINCT r) FROM raw_payments r GROUP BY ALL
    UNION ALL SELECT 'raw_refunds', refund_id, count(*), count(DISTINCT r) FROM raw_refunds r GROUP BY ALL
)
SELECT *, if(distinct_rows = 1, 'copy', 'conflict') AS kind FROM record WHERE row_count > 1
