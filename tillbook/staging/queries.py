"""The base views and business metrics as queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.staging import orders, questions, views
from tillbook.staging.shop import Shop


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, with a fallback label for blank categories."""
    return Shop.in_folder(spark, data_dir).products


def payments_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum captured payments per order to avoid join fan-out from multiple payments."""
    return orders.captured_per_order(Shop.in_folder(spark, data_dir).payments)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a captured payment and are not canceled."""
    return views.valid_orders(Shop.in_folder(spark, data_dir))


def order_gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross revenue of each valid order at the charged prices."""
    return views.order_gross_revenue(Shop.in_folder(spark, data_dir))


def order_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum refunds per order, regardless of order status."""
    return orders.refunded_per_order(Shop.in_folder(spark, data_dir).refunds)


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its captured amount, quantity, refunds, and gross and net revenue."""
    return Shop.in_folder(spark, data_dir).ledger


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first valid order date."""
    return orders.first_purchases(Shop.in_folder(spark, data_dir).valid_orders)


def net_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross and net revenue, with refunds attributed to the order month."""
    return questions.net_revenue_by_month(Shop.in_folder(spark, data_dir).sales)


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by the month of their first valid order."""
    return questions.new_customers_by_month(
        Shop.in_folder(spark, data_dir).valid_orders
    )


def gross_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross revenue of valid orders per category, highest first."""
    return questions.gross_revenue_by_category(
        Shop.in_folder(spark, data_dir).sold_categories
    )


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average gross order value of valid orders with items."""
    return questions.average_ticket(Shop.in_folder(spark, data_dir).sales)
