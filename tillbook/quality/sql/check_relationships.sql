WITH orphan (child_table, column_name, missing_id, parent_table, record_id) AS (
    SELECT 'raw_orders', 'customer_id', customer_id, 'raw_customers', order_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id, 'raw_products', order_item_id
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id, 'raw_orders', order_item_id
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_payments', 'order_id', order_id, 'raw_orders', payment_id
    FROM raw_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_refunds', 'order_id', order_id, 'raw_orders', refund_id
    FROM raw_refunds ANTI JOIN raw_orders USING (order_id)
)
SELECT * EXCLUDE (record_id), count(*) AS row_count, min(record_id) AS first_record_id
FROM orphan GROUP BY ALL
