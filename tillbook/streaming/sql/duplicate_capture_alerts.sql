SELECT
    order_id, amount, row_number() OVER (PARTITION BY order_id, amount) AS occurrence,
    (amount * (occurrence - 1))::DECIMAL(38, 2) AS excess_amount
FROM capture QUALIFY occurrence > 1
