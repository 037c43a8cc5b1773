SELECT
    coalesce(order_month, 'all') AS period, count(*) AS total_orders,
    min(gross) AS min_value, max(gross) AS max_value,
    round(((sum(gross) * 1000)::HUGEINT // nullif(count(*), 0)) * 0.001, 2) AS avg_ticket,
    median(gross::DOUBLE) AS median_value
FROM sale GROUP BY ROLLUP (order_month) HAVING count(*) > 0
