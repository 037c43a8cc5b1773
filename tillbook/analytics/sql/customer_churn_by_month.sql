WITH activity AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS start FROM sale
),
movement AS (
    SELECT
        start, customer_id,
        present.customer_id IS NOT NULL AS is_active, earlier.customer_id IS NOT NULL AS was_active,
        start = min(start) OVER (PARTITION BY customer_id) AS is_first
    FROM activity present
    FULL JOIN (SELECT customer_id, start + INTERVAL 1 MONTH AS start FROM activity) earlier USING (customer_id, start)
)
SELECT
    strftime(start, '%Y-%m') AS order_month,
    count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_first) AS first_time,
    count(*) FILTER (is_active AND was_active) AS retained,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS reactivated,
    count(*) FILTER (NOT is_active) AS churned,
    churned / nullif(count(*) FILTER (was_active), 0) AS churn_rate
FROM (SELECT DISTINCT date_trunc('month', day) AS start FROM calendar_day) LEFT JOIN movement USING (start)
GROUP BY start
