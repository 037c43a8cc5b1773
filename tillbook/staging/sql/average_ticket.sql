SELECT
    count(*) AS total_valid_orders,
    sum(gross) AS total_gross_revenue,
    round(((sum(gross) * 1000)::HUGEINT // nullif(count(*), 0)) * 0.001, 2) AS avg_ticket
FROM sale
