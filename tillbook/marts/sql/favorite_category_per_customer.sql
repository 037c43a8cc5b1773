SELECT DISTINCT ON (customer_id) customer_id, category AS favorite_category
FROM categorized_item GROUP BY customer_id, category ORDER BY sum(revenue) DESC, category
