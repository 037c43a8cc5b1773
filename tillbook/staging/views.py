"""DataFrame definitions of the fifteen staging views."""

from pyspark.sql import DataFrame

from tillbook.quality.detectors import DETECTORS
from tillbook.staging import questions
from tillbook.staging.orders import captured_per_order, refunded_per_order
from tillbook.staging.shop import Shop


def valid_orders(shop: Shop) -> DataFrame:
    """Return the header columns and captured amount of each valid order."""
    return shop.valid_orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "order_month",
        "total_captured",
    )


def order_gross_revenue(shop: Shop) -> DataFrame:
    """Return the gross revenue of each valid order with items."""
    return shop.sales.select("order_id", "gross_revenue")


def staging_views(shop: Shop) -> dict[str, DataFrame]:
    """Return all views in dependency order: base views, business metrics, data quality checks."""
    category_sales = shop.sold_categories
    return {
        "stg_dim_products": shop.products,
        "stg_payments_captured": captured_per_order(shop.payments),
        "stg_valid_orders": valid_orders(shop),
        "stg_order_gross_revenue": order_gross_revenue(shop),
        "stg_order_refunds": refunded_per_order(shop.refunds),
        "stg_q1_net_revenue_by_month": questions.net_revenue_by_month(shop.sales),
        "stg_q2_new_customers_by_month": questions.new_customers_by_month(
            shop.valid_orders
        ),
        "stg_q3_gross_revenue_by_category": questions.gross_revenue_by_category(
            category_sales
        ),
        "stg_q4_avg_ticket": questions.average_ticket(shop.sales),
        **{
            f"stg_dq_{detector.name}": detector.findings(shop) for detector in DETECTORS
        },
    }
