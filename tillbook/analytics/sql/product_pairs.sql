WITH line AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_line
),
pair AS (
    SELECT
        a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM line a JOIN line b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT
    *, pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
    (SELECT count(*) FROM sale) * pair_orders / (orders_a * orders_b) AS lift
FROM pair WHERE pair_orders >= 3 AND 10000 * pair_orders >= (SELECT count(*) FROM sale)
