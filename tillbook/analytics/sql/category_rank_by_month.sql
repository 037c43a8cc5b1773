WITH ranked AS (
    SELECT
        order_month, category, sum(revenue) AS gross_revenue,
        row_number() OVER (PARTITION BY order_month ORDER BY sum(revenue) DESC, category)::INT AS revenue_rank,
        sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY order_month), 0) AS revenue_share
    FROM categorized_item GROUP BY order_month, category
)
SELECT ranked.*, earlier.revenue_rank AS previous_rank
FROM ranked LEFT JOIN ranked earlier
    ON earlier.category = ranked.category
    AND (earlier.order_month || '-01')::DATE + INTERVAL 1 MONTH = (ranked.order_month || '-01')::DATE
