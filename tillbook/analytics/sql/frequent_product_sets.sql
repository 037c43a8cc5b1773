WITH RECURSIVE occurrence AS (
    SELECT order_id, [product_id] AS product_ids FROM basket_line
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrence JOIN basket_line USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (SELECT greatest(5, count(*) / 5000) FROM sale)
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS order_count
FROM occurrence WHERE len(product_ids) > 1 GROUP BY ALL
