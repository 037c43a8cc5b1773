WITH canceled AS (SELECT as_of, order_id FROM orders_then WHERE status = 'canceled'),
shown (as_of, detector, record_id) AS (
    SELECT as_of, 'duplicate_payments', order_id FROM payments_then
    WHERE payment_status = 'captured' GROUP BY as_of, order_id, amount HAVING count(*) > 1
    UNION
    SELECT as_of, 'mixed_payment_status', order_id FROM payments_then
    GROUP BY as_of, order_id HAVING count(DISTINCT payment_status) > 1
    UNION
    SELECT as_of, 'canceled_with_capture', order_id
    FROM payments_then JOIN canceled USING (as_of, order_id) WHERE payment_status = 'captured'
    UNION
    SELECT as_of, 'products_no_category', product_id
    FROM moment JOIN raw_products ON NOT coalesce(regexp_matches(category, '[^\t-\r\x85\pZ]'), false)
    UNION
    SELECT as_of, 'price_divergence', order_item_id
    FROM order_items_then JOIN raw_products USING (product_id) WHERE unit_price != list_price
    UNION
    SELECT as_of, 'refunds_on_canceled', refund_id FROM refunds_then JOIN canceled USING (as_of, order_id)
),
state AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) AS state_no, lead(as_of) OVER (ORDER BY as_of) AS next_load
    FROM moment
),
run AS (
    SELECT *, state_no - row_number() OVER (PARTITION BY detector, record_id ORDER BY as_of) AS run_no
    FROM shown JOIN state USING (as_of)
)
SELECT
    detector, record_id,
    row_number() OVER (PARTITION BY detector, record_id ORDER BY run_no) AS episode,
    if(isfinite(min(as_of)), min(as_of), NULL) AS opened_on,
    if(count(next_load) = count(*), max(next_load), NULL) AS resolved_on
FROM run GROUP BY detector, record_id, run_no
