SELECT
    item.*, list_price,
    CASE
        WHEN unit_price < list_price THEN (list_price::DECIMAL(19, 2) - unit_price) * quantity
        WHEN unit_price >= list_price THEN 0
    END::DECIMAL(38, 2) AS discount_amount
FROM raw_order_items item LEFT JOIN catalog_entry USING (product_id)
