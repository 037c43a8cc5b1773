WITH purchase_day AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM sale)
)
SELECT
    customer_id, count(*) AS purchase_days, median(gap) AS median_gap_days, max(gap)::INT AS max_gap_days,
    (DATE '2026-05-01' - max(order_date))::INT AS days_since_last,
    days_since_last > 2 * median_gap_days AS is_overdue
FROM purchase_day GROUP BY customer_id HAVING count(*) > 1
