WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY first_month) AS cohort_size FROM first_purchase
),
cell AS (
    SELECT
        first_month AS cohort_month, date_diff('month', first_date, order_date)::INT AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) / min(cohort_size) AS retention, sum(net) AS net_revenue
    FROM sale JOIN member USING (customer_id) GROUP BY ALL
)
SELECT *, sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_net
FROM cell
