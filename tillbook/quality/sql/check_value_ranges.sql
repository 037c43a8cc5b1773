WITH placed AS (
    SELECT order_id, min(order_date) AS placed_on FROM raw_orders GROUP BY ALL
),
number (table_name, record_id, column_name, shown) AS (
    SELECT 'raw_products', product_id, 'list_price', list_price::VARCHAR FROM raw_products
    UNION ALL SELECT 'raw_order_items', order_item_id, 'quantity', quantity::VARCHAR FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', order_item_id, 'unit_price', unit_price::VARCHAR FROM raw_order_items
    UNION ALL SELECT 'raw_payments', payment_id, 'amount', amount::VARCHAR FROM raw_payments
    UNION ALL SELECT 'raw_refunds', refund_id, 'amount', amount::VARCHAR FROM raw_refunds
),
dated (table_name, record_id, column_name, day, placed_on) AS (
    SELECT 'raw_customers', customer_id, 'signup_date', signup_date, NULL FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_id, 'order_date', order_date, NULL FROM raw_orders
    UNION ALL SELECT 'raw_orders', order_id, 'canceled_at', canceled_at, order_date FROM raw_orders
    UNION ALL SELECT 'raw_payments', payment_id, 'payment_date', payment_date, placed_on
    FROM raw_payments LEFT JOIN placed USING (order_id)
    UNION ALL SELECT 'raw_refunds', refund_id, 'refund_date', refund_date, placed_on
    FROM raw_refunds LEFT JOIN placed USING (order_id)
)
SELECT table_name, record_id, column_name, 'not_positive' AS rule, shown AS bad_value
FROM number WHERE shown::DECIMAL(38, 2) <= 0
UNION ALL
SELECT table_name, record_id, column_name, 'out_of_period', day::VARCHAR
FROM dated WHERE day NOT BETWEEN DATE '2000-01-01' AND DATE '2026-05-01'
UNION ALL
SELECT table_name, record_id, column_name, 'before_order', day::VARCHAR
FROM dated WHERE day < placed_on
