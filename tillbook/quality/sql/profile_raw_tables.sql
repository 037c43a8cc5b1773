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
tally AS (
    SELECT
        table_name, column_name, value, count(*) AS uses,
        column_name IN ('quantity', 'unit_price', 'list_price', 'amount') AS is_number,
        if(is_number, try_cast(value AS DECIMAL(38, 2)), 0) AS number
    FROM cell WHERE value IS NOT NULL GROUP BY ALL
),
declared AS (
    SELECT 'raw_customers' AS table_name, column_name FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_products', column_name FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_orders', column_name FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_order_items', column_name FROM (DESCRIBE raw_order_items)
    UNION ALL SELECT 'raw_payments', column_name FROM (DESCRIBE raw_payments)
    UNION ALL SELECT 'raw_refunds', column_name FROM (DESCRIBE raw_refunds)
)
SELECT
    table_name, column_name,
    coalesce(sum(uses), 0)::BIGINT AS value_count,
    count(value) AS distinct_count,
    first(value ORDER BY number, value) AS min_value,
    last(value ORDER BY number, value) AS max_value,
    first(value ORDER BY uses DESC, number, value) AS top_value,
    coalesce(max(uses), 0) AS top_count
FROM declared LEFT JOIN tally USING (table_name, column_name)
GROUP BY ALL
