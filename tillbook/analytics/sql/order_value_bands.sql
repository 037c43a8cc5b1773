WITH span (band, low, high) AS (
    VALUES (1, NULL, 50), (2, 50, 100), (3, 100, 250), (4, 250, 500), (5, 500, 1000), (6, 1000, NULL)
),
filled AS (
    SELECT
        band, low::DECIMAL(18, 2) AS lower_limit, high::DECIMAL(18, 2) AS upper_limit,
        count(gross) AS total_orders, coalesce(sum(gross), 0) AS gross_revenue
    FROM span LEFT JOIN sale ON (low IS NULL OR gross >= low) AND (high IS NULL OR gross < high)
    GROUP BY ALL
)
SELECT
    *,
    total_orders / nullif(sum(total_orders) OVER (), 0) AS order_share,
    gross_revenue / nullif(sum(gross_revenue) OVER (), 0) AS revenue_share
FROM filled
