-- The terms that the statements of this folder share.
WITH finding_count (detector, severity, table_name, findings) AS (
    SELECT 'duplicate_payments', 'high', 'raw_payments', count(*)
    FROM (SELECT 1 FROM capture GROUP BY order_id, amount HAVING count(*) > 1)
    UNION ALL SELECT 'mixed_payment_status', 'medium', 'raw_payments', count(*)
    FROM (SELECT 1 FROM raw_payments GROUP BY order_id HAVING min(payment_status) < max(payment_status))
    UNION ALL SELECT 'products_no_category', 'medium', 'raw_products', count(*)
    FROM raw_products WHERE category IS NULL OR regexp_full_match(category, '[\t-\r\x85\pZ]*')
    UNION ALL SELECT 'price_divergence', 'medium', 'raw_order_items', count(*)
    FROM raw_order_items JOIN raw_products USING (product_id) WHERE unit_price != list_price
    UNION ALL SELECT 'canceled_with_capture', 'low', 'raw_payments', count(*)
    FROM capture JOIN raw_orders USING (order_id) WHERE status = 'canceled'
    UNION ALL SELECT 'refunds_on_canceled', 'low', 'raw_refunds', count(*)
    FROM raw_refunds JOIN raw_orders USING (order_id) WHERE status = 'canceled'
)
