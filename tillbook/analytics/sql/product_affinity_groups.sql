WITH RECURSIVE line AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_line
),
link AS (
    SELECT a.product_id, b.product_id AS partner
    FROM line a JOIN line b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY a.product_id, b.product_id, a.orders, b.orders
    HAVING count(*) >= 3 AND 100 * count(*) >= 3 * (a.orders + b.orders - count(*))
),
reach AS (
    SELECT DISTINCT product_id, product_id AS origin FROM basket_line
    UNION
    SELECT partner, origin FROM reach JOIN link USING (product_id) WHERE origin < partner
)
SELECT
    product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
    (SELECT count(*) FROM link WHERE product_id = reach.product_id) AS link_count
FROM reach GROUP BY product_id
