WITH taken AS (
    SELECT snapshot_date, row_number() OVER by_date AS position, lead(snapshot_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)
    WINDOW by_date AS (ORDER BY snapshot_date)
),
sighting AS (
    SELECT
        *,
        position - row_number() OVER (
            PARTITION BY product_id, product_name, category, list_price ORDER BY position
        ) AS run
    FROM (SELECT DISTINCT ON (product_id, snapshot_date) * FROM product_snapshots ORDER BY ALL NULLS LAST)
    JOIN taken USING (snapshot_date)
)
SELECT
    product_id, row_number() OVER (PARTITION BY product_id ORDER BY min(position))::INT AS version,
    product_name, category, list_price,
    min(snapshot_date) AS valid_from, last(next_date ORDER BY position) AS valid_to,
    bool_or(next_date IS NULL) AS is_current
FROM sighting GROUP BY product_id, product_name, category, list_price, run
