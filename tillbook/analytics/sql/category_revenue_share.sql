WITH mix AS (
    SELECT category, false AS is_total, sum(revenue) AS gross_revenue FROM categorized_item GROUP BY category
    UNION ALL SELECT 'Total', true, coalesce(sum(revenue), 0) FROM categorized_item
)
SELECT
    * EXCLUDE (overall),
    round(((gross_revenue * 1000000)::HUGEINT // nullif(overall * 100, 0)::HUGEINT) * 0.01, 1) AS share_pct
FROM (SELECT *, (SELECT sum(revenue) FROM categorized_item) AS overall FROM mix)
