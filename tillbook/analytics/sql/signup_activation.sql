SELECT
    strftime(signup_date, '%Y-%m') AS signup_month, count(*) AS registered, count(first_date) AS buyers,
    count(*) FILTER (first_date - signup_date BETWEEN 0 AND 30) AS buyers_within_30_days,
    median(first_date - signup_date) FILTER (first_date >= signup_date) AS median_delay_days
FROM registered_customer LEFT JOIN first_purchase USING (customer_id)
GROUP BY ALL
