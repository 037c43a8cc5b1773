SELECT customer_id, first_date AS first_order_date FROM first_purchase
