"""Spark SQL definitions of the staging views, since a catalog can only persist views as SQL.

They implement the same rules as :mod:`tillbook.staging.views`, and tests check that both match.
A placeholder in braces refers to a raw table, an earlier view or a key of ``SQL_EXPRESSIONS``.
"""

from tillbook import rules
from tillbook.functions.text import NON_WHITESPACE_PATTERN, sql_literal
from tillbook.quality.detectors import ISSUES

SQL_EXPRESSIONS = {
    "is_capture": f"payment_status = {sql_literal(rules.CAPTURED)}",
    "is_canceled": f"status = {sql_literal(rules.CANCELED)}",
    "lacks_category": f"(category IS NULL OR category NOT RLIKE {sql_literal(NON_WHITESPACE_PATTERN)})",
    "uncategorized": sql_literal(rules.UNCATEGORIZED),
    "line_revenue": "CAST(quantity * unit_price AS decimal(38, 2))",
    **{
        f"{name}_issue": f"{sql_literal(text)} AS issue"
        for name, text in ISSUES.items()
    },
}

# The description and SQL statement of each view, in dependency order.
VIEWS = {
    "stg_dim_products": (
        "One row per product, with a label in place of a blank category.",
        """
        SELECT product_id, product_name,
            if({lacks_category}, {uncategorized}, category) AS category, list_price
        FROM (
            SELECT product_id, smallest.* FROM (
                SELECT product_id, min(struct(
                    isnull(product_name), product_name,
                    isnull(category), category,
                    isnull(list_price), list_price
                )) AS smallest
                FROM {raw_products} GROUP BY product_id
            )
        )
        """,
    ),
    "stg_payments_captured": (
        "The captured money of each order that has a capture.",
        """
        SELECT order_id, CAST(sum(amount) AS decimal(38, 2)) AS total_captured
        FROM {raw_payments} WHERE {is_capture} GROUP BY order_id
        """,
    ),
    "stg_valid_orders": (
        "The paid orders that are not canceled.",
        """
        SELECT order_id, customer_id, order_date, status,
            date_format(order_date, 'yyyy-MM') AS order_month, total_captured
        FROM (
            SELECT order_id, smallest.* FROM (
                SELECT order_id, min(struct(
                    isnull(customer_id), customer_id,
                    isnull(order_date), order_date,
                    isnull(status), status
                )) AS smallest
                FROM {raw_orders} GROUP BY order_id
            )
        )
        JOIN {stg_payments_captured} USING (order_id)
        WHERE NOT {is_canceled}
        """,
    ),
    "stg_order_gross_revenue": (
        "The gross revenue of each sale.",
        """
        SELECT order_id, gross_revenue
        FROM (
            SELECT order_id, sum({line_revenue}) AS gross_revenue
            FROM {raw_order_items} GROUP BY order_id
        )
        JOIN {stg_valid_orders} USING (order_id)
        """,
    ),
    "stg_order_refunds": (
        "The refunded money of each order that has a refund.",
        """
        SELECT order_id, CAST(sum(amount) AS decimal(38, 2)) AS total_refunded
        FROM {raw_refunds} GROUP BY order_id
        """,
    ),
    "stg_q1_net_revenue_by_month": (
        "Gross revenue, refunds and net revenue per order month.",
        """
        SELECT *, gross_revenue - total_refunds AS net_revenue
        FROM (
            SELECT order_month, sum(gross_revenue) AS gross_revenue,
                coalesce(sum(total_refunded), 0) AS total_refunds
            FROM {stg_valid_orders}
            JOIN (
                SELECT order_id, sum({line_revenue}) AS gross_revenue
                FROM {raw_order_items} GROUP BY order_id
            ) USING (order_id)
            LEFT JOIN {stg_order_refunds} USING (order_id)
            GROUP BY order_month
        )
        ORDER BY order_month
        """,
    ),
    "stg_q2_new_customers_by_month": (
        "Customers per month of their first valid order.",
        """
        SELECT date_format(first_day, 'yyyy-MM') AS order_month, count(*) AS new_customers
        FROM (SELECT min(order_date) AS first_day FROM {stg_valid_orders} GROUP BY customer_id)
        GROUP BY 1 ORDER BY 1
        """,
    ),
    # Casting the join keys to binary lets AQE split skewed partitions, as in ``lookup_join``.
    "stg_q3_gross_revenue_by_category": (
        "Gross revenue per category of the known products.",
        """
        SELECT category, sum(revenue) AS gross_revenue
        FROM (
            SELECT product_id, sum({line_revenue}) AS revenue
            FROM {raw_order_items} AS item LEFT SEMI JOIN {stg_valid_orders} AS valid
                ON CAST(item.order_id AS binary) = CAST(valid.order_id AS binary)
            GROUP BY product_id
        )
        JOIN {stg_dim_products} USING (product_id)
        GROUP BY category ORDER BY gross_revenue DESC, category
        """,
    ),
    "stg_q4_avg_ticket": (
        "The number of sales, their gross revenue and the gross per sale.",
        """
        SELECT sales AS total_valid_orders, gross AS total_gross_revenue,
            CAST(round(try_divide(gross * 1000 - try_mod(gross * 1000, sales), sales) / 1000, 2)
                AS decimal(38, 2)) AS avg_ticket
        FROM (SELECT count(*) AS sales, sum(gross_revenue) AS gross FROM {stg_order_gross_revenue})
        """,
    ),
    "stg_dq_duplicate_payments": (
        "Amounts captured more than once on one order.",
        """
        SELECT order_id, amount, count(*) AS occurrences, {duplicate_payments_issue}
        FROM {raw_payments} WHERE {is_capture} GROUP BY order_id, amount HAVING count(*) > 1
        """,
    ),
    "stg_dq_mixed_payment_status": (
        "Orders whose payments carry more than one status.",
        """
        SELECT order_id,
            array_join(sort_array(collect_set(payment_status)), ',') AS payment_statuses,
            count(*) AS payment_count, {mixed_payment_status_issue}
        FROM {raw_payments} GROUP BY order_id HAVING size(collect_set(payment_status)) > 1
        """,
    ),
    "stg_dq_products_no_category": (
        "Catalog rows whose category is missing or blank.",
        """
        SELECT product_id, product_name, category, {products_no_category_issue}
        FROM {raw_products} WHERE {lacks_category}
        """,
    ),
    "stg_dq_price_divergence": (
        "Items sold at a price other than today's list price.",
        """
        SELECT order_item_id, order_id, product_id, unit_price AS sold_price, list_price,
            CAST(unit_price - list_price AS decimal(38, 2)) AS price_diff, {price_divergence_issue}
        FROM {raw_order_items} JOIN {raw_products} USING (product_id)
        WHERE unit_price != list_price
        """,
    ),
    "stg_dq_canceled_with_capture": (
        "Money captured on canceled orders.",
        """
        SELECT order_id, status, canceled_at, payment_status, amount, {canceled_with_capture_issue}
        FROM {raw_payments} JOIN {raw_orders} USING (order_id)
        WHERE {is_capture} AND {is_canceled}
        """,
    ),
    "stg_dq_refunds_on_canceled": (
        "Refunds recorded on canceled orders.",
        """
        SELECT refund_id, order_id, amount, reason, status, {refunds_on_canceled_issue}
        FROM {raw_refunds} JOIN {raw_orders} USING (order_id)
        WHERE {is_canceled}
        """,
    ),
}
