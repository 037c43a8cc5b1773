SELECT
    order_id, customer_id, order_date, gross AS gross_revenue, captured AS total_captured,
    captured - gross AS difference,
    CASE
        WHEN captured > gross THEN 'overpaid'
        WHEN captured < gross THEN 'underpaid'
        ELSE 'amount_missing'
    END AS finding
FROM sale WHERE captured IS DISTINCT FROM gross
