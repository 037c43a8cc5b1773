SELECT registered_customer.*, count(order_id) AS attempted_orders, max(order_date) AS last_attempt_date
FROM registered_customer
ANTI JOIN valid_order USING (customer_id)
LEFT JOIN order_header USING (customer_id)
GROUP BY ALL
