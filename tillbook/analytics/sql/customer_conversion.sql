SELECT
    count(*) AS registered_customers, count(first_date) AS buyers,
    count(*) - count(first_date) AS never_buyers,
    round(((count(first_date) * 1000000)::HUGEINT // nullif(count(*) * 100, 0)::HUGEINT) * 0.01, 1) AS conversion_pct
FROM registered_customer LEFT JOIN first_purchase USING (customer_id)
