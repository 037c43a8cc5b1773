WITH account AS (
    SELECT
        customer_id, customer_name, country, signup_date,
        count(order_id) AS sales,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        (DATE '2026-05-01' - max(order_date))::INT AS recency,
        coalesce(sum(gross), 0) AS gross,
        coalesce(sum(refunds), 0) AS refunds
    FROM registered_customer LEFT JOIN sale USING (customer_id)
    GROUP BY ALL
),
with_cancellations AS (
    SELECT
        *,
        (SELECT count(*) FROM order_header WHERE customer_id = account.customer_id AND status = 'canceled') AS canceled
    FROM account
)
SELECT
    customer_id, customer_name, country, signup_date,
    sales AS total_valid_orders,
    canceled AS total_canceled_orders,
    round(((100 * canceled * 1000)::HUGEINT // nullif(sales + canceled, 0)) * 0.001, 2)::DECIMAL(5, 2) AS cancel_rate,
    first_order_date, last_order_date,
    recency AS days_since_last_order,
    (DATE '2026-05-01' - signup_date)::INT AS days_as_customer,
    gross AS gross_revenue,
    refunds AS total_refunds,
    gross - refunds AS net_revenue,
    round(((gross * 1000)::HUGEINT // greatest(sales, 1)) * 0.001, 2) AS avg_ticket,
    (
        SELECT category FROM categorized_item WHERE customer_id = a.customer_id
        GROUP BY category ORDER BY sum(revenue) DESC, category LIMIT 1
    ) AS favorite_category,
    (
        SELECT payment_method FROM capture JOIN valid_order USING (order_id)
        WHERE customer_id = a.customer_id
        GROUP BY payment_method ORDER BY count(*) DESC, payment_method NULLS LAST LIMIT 1
    ) AS favorite_payment_method,
    recency AS rfm_recency_days,
    sales AS rfm_frequency,
    gross - refunds AS rfm_monetary
FROM with_cancellations a
