WITH mart (mart_name, row_count, needs_registration) AS (
    SELECT 'trusted_fact_orders', count(*), false FROM sale
    UNION ALL SELECT 'trusted_daily_revenue', count(DISTINCT order_date), false FROM sale
    UNION ALL SELECT 'trusted_monthly_revenue', count(DISTINCT order_month), false FROM sale
    UNION ALL SELECT 'trusted_customer_orders_summary', count(*), true FROM registered_customer
),
marked AS (
    SELECT *, customer_id IN (SELECT customer_id FROM raw_customers) AS is_registered FROM sale
)
SELECT
    mart_name, row_count,
    coalesce(sum(gross), 0) AS gross_revenue,
    coalesce(sum(refunds), 0) AS total_refunds,
    coalesce(sum(net), 0) AS net_revenue
FROM mart LEFT JOIN marked ON is_registered OR NOT needs_registration
GROUP BY ALL
