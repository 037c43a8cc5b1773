WITH previous AS (
    SELECT DISTINCT ON (product_id) * FROM product_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
    ORDER BY ALL NULLS LAST
)
SELECT
    product_id, today.product_name, today.list_price,
    if(snapshot_date IS NULL, 'new_product', 'category_lost') AS alert,
    previous.category AS previous_category
FROM catalog_entry today LEFT JOIN previous USING (product_id)
WHERE is_blank AND (snapshot_date IS NULL OR regexp_matches(previous.category, '[^\t-\r\x85\pZ]'))
