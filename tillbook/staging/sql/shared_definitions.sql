-- The terms that all plain SQL statements share. The list is put in front of each of them.
-- DuckDB divides decimals as doubles, so rounded ratios are stated as divisions of whole numbers.
WITH order_header AS (
    SELECT DISTINCT ON (order_id) * FROM raw_orders ORDER BY ALL NULLS LAST
),
registered_customer AS (
    SELECT DISTINCT ON (customer_id) * FROM raw_customers ORDER BY ALL NULLS LAST
),
catalog_entry AS (
    SELECT *, NOT coalesce(regexp_matches(category, '[^\t-\r\x85\pZ]'), false) AS is_blank
    FROM (SELECT DISTINCT ON (product_id) * FROM raw_products ORDER BY ALL NULLS LAST)
),
labeled_product AS (
    SELECT * EXCLUDE (is_blank) REPLACE (if(is_blank, 'Sem Categoria', category) AS category)
    FROM catalog_entry
),
capture AS (
    FROM raw_payments WHERE payment_status = 'captured'
),
ledger AS (
    SELECT *, gross - refunds AS net
    FROM (
        SELECT
            h.*,
            strftime(order_date, '%Y-%m') AS order_month,
            order_id IN (SELECT order_id FROM capture) AS is_paid,
            (SELECT sum(amount) FROM capture WHERE order_id = h.order_id) AS captured,
            (SELECT sum(quantity) FROM raw_order_items WHERE order_id = h.order_id)::BIGINT AS units,
            (SELECT sum(quantity * unit_price) FROM raw_order_items WHERE order_id = h.order_id) AS gross,
            coalesce((SELECT sum(amount) FROM raw_refunds WHERE order_id = h.order_id), 0) AS refunds
        FROM order_header h
    )
),
valid_order AS (
    FROM ledger WHERE is_paid AND status != 'canceled'
),
sale AS (
    FROM valid_order WHERE gross IS NOT NULL
),
first_purchase AS (
    SELECT customer_id, min(order_date) AS first_date, min(order_month) AS first_month
    FROM valid_order GROUP BY ALL
),
sold_item AS (
    SELECT order_id, customer_id, order_date, order_month, product_id, quantity * unit_price AS revenue
    FROM valid_order JOIN raw_order_items USING (order_id)
),
categorized_item AS (
    SELECT sold_item.*, category FROM sold_item JOIN labeled_product USING (product_id)
),
basket_line AS (
    SELECT DISTINCT order_id, product_id FROM sold_item
),
calendar_day AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
    FROM sale
),
-- The shop rebuilt in full as of each load.
moment AS (
    SELECT DATE '-infinity' AS as_of
    UNION SELECT load_date FROM incr_orders UNION SELECT load_date FROM incr_order_items
    UNION SELECT load_date FROM incr_payments UNION SELECT load_date FROM incr_refunds
),
orders_then AS (
    FROM moment JOIN (FROM raw_orders UNION ALL BY NAME FROM incr_orders)
        ON coalesce(load_date <= as_of, true)
    QUALIFY load_date IS NOT DISTINCT FROM max(load_date) OVER (PARTITION BY as_of, order_id)
),
order_items_then AS (
    FROM moment JOIN (FROM raw_order_items UNION ALL BY NAME FROM incr_order_items)
        ON coalesce(load_date <= as_of, true)
    QUALIFY load_date IS NOT DISTINCT FROM max(load_date) OVER (PARTITION BY as_of, order_item_id)
),
payments_then AS (
    FROM moment JOIN (FROM raw_payments UNION ALL BY NAME FROM incr_payments)
        ON coalesce(load_date <= as_of, true)
    QUALIFY load_date IS NOT DISTINCT FROM max(load_date) OVER (PARTITION BY as_of, payment_id)
),
refunds_then AS (
    FROM moment JOIN (FROM raw_refunds UNION ALL BY NAME FROM incr_refunds)
        ON coalesce(load_date <= as_of, true)
    QUALIFY load_date IS NOT DISTINCT FROM max(load_date) OVER (PARTITION BY as_of, refund_id)
),
ledger_then AS (
    SELECT
        *,
        strftime(order_date, '%Y-%m') AS order_month,
        coalesce(refunded, 0) AS refunds,
        gross - refunds AS net,
        coalesce(captures > 0 AND status != 'canceled', false) AS is_valid,
        is_valid AND gross IS NOT NULL AS is_sale
    FROM (SELECT DISTINCT ON (as_of, order_id) * FROM orders_then ORDER BY ALL NULLS LAST)
    NATURAL LEFT JOIN (
        SELECT as_of, order_id, sum(quantity)::BIGINT AS units, sum(quantity * unit_price) AS gross
        FROM order_items_then GROUP BY ALL
    )
    NATURAL LEFT JOIN (
        SELECT as_of, order_id, count(*) AS captures, sum(amount) AS captured
        FROM payments_then WHERE payment_status = 'captured' GROUP BY ALL
    )
    NATURAL LEFT JOIN (SELECT as_of, order_id, sum(amount) AS refunded FROM refunds_then GROUP BY ALL)
)
