SELECT
    CASE grouping(order_year, order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level,
    coalesce(order_month, order_year, 'all') AS period,
    count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers,
    coalesce(sum(gross), 0) AS gross_revenue,
    coalesce(sum(refunds), 0) AS total_refunds,
    coalesce(sum(net), 0) AS net_revenue
FROM (SELECT *, order_month[:4] AS order_year FROM sale)
GROUP BY ROLLUP (order_year, order_month)
