SELECT
    day AS activity_date,
    count(DISTINCT customer_id) FILTER (day - order_date < 1) AS active_1d,
    count(DISTINCT customer_id) FILTER (day - order_date < 7) AS active_7d,
    count(DISTINCT customer_id) FILTER (day - order_date < 30) AS active_30d,
    count(DISTINCT customer_id) AS active_90d
FROM calendar_day LEFT JOIN sale ON order_date BETWEEN day - 89 AND day
GROUP BY day
