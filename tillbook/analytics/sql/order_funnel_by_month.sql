WITH stage AS (
    SELECT
        order_month,
        CASE
            WHEN status = 'canceled' THEN 'canceled'
            WHEN status IS NULL THEN 'no_status'
            WHEN NOT is_paid THEN 'not_captured'
            WHEN gross IS NULL THEN 'no_items'
            ELSE 'sale'
        END AS outcome,
        count(*) AS total_orders, coalesce(sum(gross), 0) AS item_value
    FROM ledger GROUP BY ALL
)
SELECT *, total_orders / sum(total_orders) OVER (PARTITION BY order_month) AS order_share FROM stage
