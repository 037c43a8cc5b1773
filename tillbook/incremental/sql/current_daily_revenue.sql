SELECT
    order_date, count(*) AS total_orders, sum(units)::BIGINT AS total_items_sold,
    count(DISTINCT customer_id) AS total_customers,
    sum(gross) AS gross_revenue, sum(refunds) AS total_refunds, sum(net) AS net_revenue
FROM ledger_now WHERE is_sale GROUP BY ALL
