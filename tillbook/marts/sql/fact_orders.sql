SELECT
    order_id, customer_id, order_date, order_month,
    year(order_date)::INT AS order_year,
    strftime(order_date, '%Y-W%V') AS order_week,
    dayname(order_date) AS day_of_week,
    customer_name, country, signup_date,
    order_date = first_date AS is_new_customer,
    status AS order_status,
    units AS total_items,
    (SELECT count(*) FROM basket_line WHERE order_id = sale.order_id) AS distinct_products,
    (
        SELECT category FROM categorized_item WHERE order_id = sale.order_id
        GROUP BY category ORDER BY sum(revenue) DESC, category LIMIT 1
    ) AS primary_category,
    (
        SELECT string_agg(DISTINCT payment_method, ',' ORDER BY payment_method)
        FROM capture WHERE order_id = sale.order_id
    ) AS payment_methods,
    refunds > 0 AS has_refund,
    gross AS gross_revenue,
    refunds AS total_refunds,
    net AS net_revenue,
    captured AS total_captured
FROM sale
JOIN first_purchase USING (customer_id)
LEFT JOIN registered_customer USING (customer_id)
