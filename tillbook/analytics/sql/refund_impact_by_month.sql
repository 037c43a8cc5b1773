SELECT
    order_month, count(*) AS total_orders, count(*) FILTER (refunds > 0) AS refunded_orders,
    sum(gross) AS gross_revenue, sum(refunds) AS total_refunds,
    round(((sum(refunds) * 1000000)::HUGEINT // nullif(sum(gross) * 100, 0)::HUGEINT) * 0.01, 1) AS refund_pct
FROM sale GROUP BY ALL
