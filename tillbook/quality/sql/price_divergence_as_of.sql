WITH listed AS (
    SELECT DISTINCT ON (product_id, snapshot_date) * FROM product_snapshots ORDER BY ALL NULLS LAST
),
dated AS (
    SELECT *, (SELECT max(snapshot_date) FROM product_snapshots WHERE snapshot_date <= order_date) AS snapshot_date
    FROM order_header
)
SELECT
    order_item_id, order_id, product_id, order_date, snapshot_date, unit_price AS sold_price, list_price,
    unit_price::DECIMAL(38, 2) - list_price AS price_diff
FROM raw_order_items JOIN dated USING (order_id) JOIN listed USING (product_id, snapshot_date)
WHERE price_diff != 0
