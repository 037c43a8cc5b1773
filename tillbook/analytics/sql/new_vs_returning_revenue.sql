SELECT
    order_month, if(order_month = first_month, 'new', 'returning') AS customer_type,
    count(DISTINCT customer_id) AS total_customers, count(*) AS total_orders,
    sum(gross) AS gross_revenue, sum(net) AS net_revenue
FROM sale JOIN first_purchase USING (customer_id) GROUP BY ALL
