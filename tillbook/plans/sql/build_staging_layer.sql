SELECT 'stg_dim_products' AS view_name, count(*) AS row_count FROM labeled_product
UNION ALL SELECT 'stg_payments_captured', count(DISTINCT order_id) FROM capture
UNION ALL SELECT 'stg_valid_orders', count(*) FROM valid_order
UNION ALL SELECT 'stg_order_gross_revenue', count(*) FROM sale
UNION ALL SELECT 'stg_order_refunds', count(DISTINCT order_id) FROM raw_refunds
UNION ALL SELECT 'stg_q1_net_revenue_by_month', count(DISTINCT order_month) FROM sale
UNION ALL SELECT 'stg_q2_new_customers_by_month', count(DISTINCT first_month) FROM first_purchase
UNION ALL SELECT 'stg_q3_gross_revenue_by_category', count(DISTINCT category) FROM categorized_item
UNION ALL SELECT 'stg_q4_avg_ticket', 1
UNION ALL SELECT 'stg_dq_' || detector, findings FROM finding_count
