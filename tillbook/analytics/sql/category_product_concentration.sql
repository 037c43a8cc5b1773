WITH earner AS (
    SELECT category, product_id, sum(revenue) AS earned FROM categorized_item GROUP BY ALL HAVING earned > 0
),
ranked AS (
    SELECT
        *, row_number() OVER best_first AS place, sum(earned) OVER best_first AS so_far,
        sum(earned) OVER (PARTITION BY category) AS overall
    FROM earner
    WINDOW best_first AS (PARTITION BY category ORDER BY earned DESC, product_id)
)
SELECT
    category, count(*) AS product_count, sum(earned) AS gross_revenue,
    arg_min(product_id, place) AS top_product_id, max(earned) / sum(earned) AS top_product_share,
    min(place) FILTER (5 * so_far >= 4 * overall) AS products_for_80_pct
FROM ranked GROUP BY ALL
