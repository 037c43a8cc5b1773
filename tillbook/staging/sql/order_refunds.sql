SELECT order_id, sum(amount) AS total_refunded FROM raw_refunds GROUP BY ALL
