SELECT order_id, sum(amount) AS total_captured FROM capture GROUP BY ALL
