WITH month AS (
    SELECT
        order_month,
        min(order_date) AS some_day,
        count(*) AS sales,
        sum(units)::BIGINT AS units,
        sum(gross) AS gross,
        sum(refunds) AS refunds,
        sum(net) AS net,
        lag(sum(net)) OVER (ORDER BY order_month) AS previous,
        count(DISTINCT customer_id) AS buyers,
        count(DISTINCT customer_id) FILTER (order_month = first_month) AS newcomers
    FROM sale JOIN first_purchase USING (customer_id)
    GROUP BY order_month
)
SELECT
    order_month,
    year(some_day)::INT AS order_year,
    month(some_day)::INT AS month_number,
    monthname(some_day) AS month_name,
    sales AS total_orders,
    units AS total_items_sold,
    gross AS gross_revenue,
    refunds AS total_refunds,
    net AS net_revenue,
    previous AS prev_month_net_revenue,
    net - previous AS mom_revenue_diff,
    round((((net - previous) * 10000000)::HUGEINT // nullif(previous * 100, 0)::HUGEINT) * 0.001, 2) AS mom_revenue_pct,
    buyers AS total_customers,
    newcomers AS new_customers,
    round(((gross * 1000)::HUGEINT // sales) * 0.001, 2) AS avg_ticket,
    (
        SELECT category FROM categorized_item WHERE order_month = month.order_month
        GROUP BY category ORDER BY sum(revenue) DESC, category LIMIT 1
    ) AS top_category
FROM month
ORDER BY order_month
