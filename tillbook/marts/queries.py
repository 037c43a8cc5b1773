"""The marts and their building blocks as queries over a directory of raw tables.

Each mart query validates its result, publishes it to the warehouse at ``target`` in a BI-optimized
layout, and returns the stored table. :mod:`tillbook.plans.trusted_layer` builds all four at once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.marts import customers, facts, revenue
from tillbook.marts.definitions import CUSTOMER_SUMMARY, DAILY, FACTS, MONTHLY, Mart
from tillbook.plans.trusted_layer import publish_marts
from tillbook.rules import REPORTING_DATE
from tillbook.session import materialize_in_small_tasks, small_tasks
from tillbook.sources.warehouse import Warehouse
from tillbook.staging.shop import Shop


def _publish_mart(
    mart: Mart, shop: Shop, target: str | None, as_of: date = REPORTING_DATE
) -> DataFrame:
    warehouse = Warehouse(shop.spark, target)
    if not target:
        # A temporary table overwrites nothing and is read once in full: skip layout and validation.
        df = mart.build(shop, as_of)
        with small_tasks(df):
            return warehouse.publish(mart.name, df)
    publish_marts(shop, warehouse, [mart], as_of)
    return warehouse.table(mart.name).read()


def daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish orders, items, revenue, refunds, customers and average order value per day."""
    return _publish_mart(DAILY, Shop.in_folder(spark, data_dir), target).orderBy(
        "order_date"
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish monthly metrics with month-over-month change, new customers and top category."""
    return _publish_mart(MONTHLY, Shop.in_folder(spark, data_dir), target).orderBy(
        "order_month"
    )


def customer_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish RFM metrics, cancel rate and favorites for each registered customer."""
    return _publish_mart(
        CUSTOMER_SUMMARY, Shop.in_folder(spark, data_dir), target, as_of
    )


def fact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the base fact table for BI queries, with one denormalized row per sale."""
    return _publish_mart(FACTS, Shop.in_folder(spark, data_dir), target)


def top_category_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue category for each month."""
    category_sales = Shop.in_folder(spark, data_dir).sold_categories
    return revenue.top_category(category_sales, "order_month", "top_category")


def favorite_category_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-spend category for each buyer, registered or not."""
    category_sales = Shop.in_folder(spark, data_dir).sold_categories
    return revenue.top_category(category_sales, "customer_id", "favorite_category")


def favorite_payment_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently used payment method for each buyer, registered or not."""
    profiles = customers.buyer_profiles(Shop.in_folder(spark, data_dir).detailed_ledger)
    return profiles.filter("captures > 0").select(
        "customer_id", "favorite_payment_method"
    )


def product_mix_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product count and primary category per order with items, valid or not."""
    shop = Shop.in_folder(spark, data_dir)
    return materialize_in_small_tasks(
        facts.product_mix_per_order(shop.items, shop.products)
    )


def payment_methods_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the methods used for each order's captured payments."""
    return facts.payment_methods_per_order(Shop.in_folder(spark, data_dir).payments)
