SELECT order_month, sum(gross) AS gross_revenue, sum(refunds) AS total_refunds, sum(net) AS net_revenue
FROM sale GROUP BY ALL ORDER BY order_month
