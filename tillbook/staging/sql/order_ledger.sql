SELECT
    order_id, customer_id, order_date, status, captured AS total_captured, is_paid AS has_capture,
    units AS total_items, gross AS gross_revenue, gross IS NOT NULL AS has_items, order_month,
    refunds AS total_refunds, net AS net_revenue
FROM ledger
