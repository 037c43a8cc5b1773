SELECT first_month AS order_month, count(*) AS new_customers
FROM first_purchase GROUP BY ALL ORDER BY order_month
