SELECT
    order_id,
    sum(quantity)::BIGINT AS total_items,
    count(DISTINCT product_id) AS distinct_products,
    sum(quantity * unit_price) AS gross_revenue,
    (
        SELECT category FROM raw_order_items JOIN labeled_product USING (product_id)
        WHERE order_id = item.order_id
        GROUP BY category ORDER BY sum(quantity * unit_price) DESC, category LIMIT 1
    ) AS primary_category
FROM raw_order_items item
GROUP BY order_id
