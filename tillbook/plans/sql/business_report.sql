WITH answer (question, label, value) AS (
    SELECT 1, order_month, sum(net) FROM sale GROUP BY order_month
    UNION ALL SELECT 2, first_month, count(*) FROM first_purchase GROUP BY first_month
    UNION ALL SELECT 3, category, sum(revenue) FROM categorized_item GROUP BY category
)
SELECT question, false AS is_total, label, value FROM answer
UNION ALL
SELECT question, true, 'Total', coalesce(sum(value), 0)
FROM (VALUES (1), (2), (3)) asked (question) LEFT JOIN answer USING (question) GROUP BY question
UNION ALL
SELECT 4, true, 'Total', round(((sum(gross) * 1000)::HUGEINT // nullif(count(*), 0)) * 0.001, 2) FROM sale
