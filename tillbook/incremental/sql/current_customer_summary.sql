SELECT
    customer_id,
    count(*) FILTER (is_sale) AS total_valid_orders,
    count(*) FILTER (status = 'canceled') AS total_canceled_orders,
    min(order_date) FILTER (is_sale) AS first_order_date,
    max(order_date) FILTER (is_sale) AS last_order_date,
    coalesce(sum(net) FILTER (is_sale), 0) AS net_revenue
FROM registered_customer LEFT JOIN ledger_now USING (customer_id) GROUP BY ALL
