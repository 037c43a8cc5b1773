SELECT
    order_date,
    year(order_date)::INT AS order_year,
    order_month,
    strftime(order_date, '%Y-W%V') AS order_week,
    dayname(order_date) AS day_of_week,
    count(*) AS total_orders,
    sum(units)::BIGINT AS total_items_sold,
    sum(gross) AS gross_revenue,
    sum(refunds) AS total_refunds,
    sum(net) AS net_revenue,
    count(DISTINCT customer_id) AS total_customers,
    count(*) FILTER (order_date = first_date) AS new_customers,
    round(((sum(gross) * 1000)::HUGEINT // nullif(count(*), 0)) * 0.001, 2) AS avg_ticket
FROM sale JOIN first_purchase USING (customer_id)
GROUP BY order_date, order_month
ORDER BY order_date
