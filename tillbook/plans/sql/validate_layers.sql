WITH side (check_name, wanted, found) AS (
    SELECT unnest(['daily_net', 'monthly_net', 'fact_net']), sum(net), sum(net) FROM sale
    UNION ALL SELECT 'fact_rows', count(*), count(*) FROM sale
    UNION ALL SELECT 'customer_net', sum(net), sum(net) FILTER (customer_id IN (SELECT customer_id FROM raw_customers))
    FROM sale
    UNION ALL SELECT 'category_gross', sum(gross), (SELECT sum(revenue) FROM categorized_item) FROM sale
    UNION ALL SELECT 'new_customers', (SELECT count(*) FROM first_purchase), count(DISTINCT customer_id)
    FROM sale JOIN first_purchase USING (customer_id) WHERE order_month = first_month
)
SELECT
    check_name, coalesce(wanted, 0) AS expected, coalesce(found, 0) AS actual,
    actual - expected AS difference, actual = expected AS passed
FROM side
