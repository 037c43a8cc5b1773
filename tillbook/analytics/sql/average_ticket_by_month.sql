SELECT order_month, round(((sum(gross) * 1000)::HUGEINT // nullif(count(*), 0)) * 0.001, 2) AS avg_ticket
FROM sale GROUP BY ALL ORDER BY order_month
