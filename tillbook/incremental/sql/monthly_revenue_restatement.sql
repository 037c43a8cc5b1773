WITH reported AS (
    SELECT as_of, order_month, count(*) AS orders, sum(gross) AS gross, sum(net) AS net
    FROM ledger_then WHERE is_sale GROUP BY ALL
),
step AS (SELECT as_of, lead(as_of) OVER (ORDER BY as_of) AS load_date FROM moment),
earlier AS (FROM reported JOIN step USING (as_of) WHERE load_date IS NOT NULL),
later AS (SELECT *, as_of AS load_date FROM reported WHERE isfinite(as_of))
SELECT
    load_date, order_month,
    coalesce(earlier.orders, 0) AS orders_before, coalesce(later.orders, 0) AS orders_after,
    coalesce(earlier.gross, 0) AS gross_before, coalesce(later.gross, 0) AS gross_after,
    coalesce(earlier.net, 0) AS net_before, coalesce(later.net, 0) AS net_after
FROM earlier FULL JOIN later USING (load_date, order_month)
WHERE orders_before != orders_after OR gross_before != gross_after OR net_before != net_after
