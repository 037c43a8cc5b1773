SELECT
    order_id, customer_id, order_date, order_month, status AS order_status,
    order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_new_customer,
    gross AS gross_revenue, refunds AS total_refunds, net AS net_revenue, captured AS total_captured
FROM ledger_now WHERE is_valid QUALIFY is_sale
