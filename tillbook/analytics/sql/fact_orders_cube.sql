WITH leading_category AS (
    SELECT DISTINCT ON (order_id) order_id, category AS primary_category
    FROM categorized_item GROUP BY order_id, category ORDER BY sum(revenue) DESC, category
)
SELECT
    grouping(order_month, country, primary_category)::INT AS grouping_code,
    order_month, country, primary_category,
    count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    sum(gross) AS gross_revenue, sum(net) AS net_revenue
FROM sale LEFT JOIN leading_category USING (order_id) LEFT JOIN registered_customer USING (customer_id)
GROUP BY CUBE (order_month, country, primary_category)
HAVING count(*) > 0
