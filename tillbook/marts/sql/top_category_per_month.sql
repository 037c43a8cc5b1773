SELECT DISTINCT ON (order_month) order_month, category AS top_category
FROM categorized_item GROUP BY order_month, category ORDER BY sum(revenue) DESC, category
