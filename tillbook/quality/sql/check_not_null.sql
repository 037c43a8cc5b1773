WITH cell AS (
    SELECT 'raw_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_refunds', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_refunds)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'raw_customers' AS table_name, column_name FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_products', column_name FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_orders', column_name FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_order_items', column_name FROM (DESCRIBE raw_order_items)
    UNION ALL SELECT 'raw_payments', column_name FROM (DESCRIBE raw_payments)
    UNION ALL SELECT 'raw_refunds', column_name FROM (DESCRIBE raw_refunds)
),
tally AS (
    SELECT
        table_name, column_name,
        ends_with(column_name, '_id') OR column_name IN ('order_date', 'quantity', 'unit_price') AS is_required,
        count(cell.table_name) AS row_count,
        count(cell.table_name) - count(value) AS null_count
    FROM declared LEFT JOIN cell USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *, CASE WHEN null_count = 0 THEN 'pass' WHEN is_required THEN 'fail' ELSE 'warn' END AS outcome
FROM tally
