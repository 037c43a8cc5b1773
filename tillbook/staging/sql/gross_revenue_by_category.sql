SELECT category, sum(revenue) AS gross_revenue
FROM categorized_item GROUP BY ALL ORDER BY gross_revenue DESC, category
