WITH moved AS (
    SELECT
        if(is_blank, 'Sem Categoria', category) AS was,
        if(is_blank AND regexp_matches(product_name, '(?i)gift card'), 'Vouchers', was) AS becomes,
        (SELECT sum(revenue) FROM sold_item WHERE product_id = catalog_entry.product_id) AS revenue
    FROM catalog_entry
),
earlier AS (SELECT was AS category, count(*) AS products, sum(revenue) AS gross FROM moved GROUP BY ALL),
later AS (SELECT becomes AS category, count(*) AS products, sum(revenue) AS gross FROM moved GROUP BY ALL)
SELECT
    category,
    coalesce(earlier.products, 0) AS products_before, coalesce(later.products, 0) AS products_after,
    coalesce(earlier.gross, 0) AS gross_before, coalesce(later.gross, 0) AS gross_after
FROM earlier FULL JOIN later USING (category)
