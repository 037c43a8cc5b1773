SELECT DISTINCT ON (customer_id) customer_id, payment_method AS favorite_payment_method
FROM capture JOIN valid_order USING (order_id)
GROUP BY customer_id, payment_method ORDER BY count(*) DESC, payment_method NULLS LAST
