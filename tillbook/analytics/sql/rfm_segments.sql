WITH buyer AS (
    SELECT
        customer_id, (DATE '2026-05-01' - max(order_date))::INT AS recency_days,
        count(*) AS frequency, sum(net) AS monetary
    FROM sale SEMI JOIN raw_customers USING (customer_id) GROUP BY ALL
),
scored AS (
    SELECT
        *,
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM buyer
)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored
