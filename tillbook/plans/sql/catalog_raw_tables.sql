WITH last AS (SELECT max(as_of) AS as_of FROM moment),
entity (name, label, required, row_count) AS (
    VALUES
        ('customers', 'Cadastro de clientes', 1, (SELECT count(*) FROM raw_customers)),
        ('products', 'Catálogo de produtos', 1, (SELECT count(*) FROM raw_products)),
        ('orders', 'Pedidos', 3, (SELECT count(*) FROM orders_then NATURAL JOIN last)),
        ('order_items', 'Itens dos pedidos', 5, (SELECT count(*) FROM order_items_then NATURAL JOIN last)),
        ('payments', 'Pagamentos', 2, (SELECT count(*) FROM payments_then NATURAL JOIN last)),
        ('refunds', 'Reembolsos', 2, (SELECT count(*) FROM refunds_then NATURAL JOIN last))
)
SELECT
    table_name,
    column_name,
    ordinal_position AS column_position,
    replace(lower(data_type), 'varchar', 'string') AS data_type,
    ordinal_position <= required AS is_required,
    label || ' - carga bruta do CSV ' || name || '_1.csv' AS table_description,
    row_count
FROM information_schema.columns JOIN entity ON table_name = 'raw_' || name
