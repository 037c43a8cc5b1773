"""Aggregations for the four core business metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from tillbook.functions.dates import month_label
from tillbook.functions.money import rounded_ratio, total, sum_amounts
from tillbook.staging.orders import REVENUE_COLUMNS, first_purchases


def net_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Sum gross revenue, refunds and net revenue per order month, oldest first."""
    return (
        sales.groupBy("order_month")
        .agg(*sum_amounts(*REVENUE_COLUMNS))
        .orderBy("order_month")
    )


def new_customers_by_month(valid_orders: DataFrame) -> DataFrame:
    """Count customers by the month of their first valid order, oldest first."""
    return (
        first_purchases(valid_orders)
        .groupBy(month_label("first_order_date").alias("order_month"))
        .agg(count("*").alias("new_customers"))
        .orderBy("order_month")
    )


def category_revenue(category_sales: DataFrame, *keys: str) -> DataFrame:
    """Sum ``revenue`` as ``gross_revenue``, grouped by ``keys`` and ``category``."""
    return category_sales.groupBy(*keys, "category").agg(
        total("revenue").alias("gross_revenue")
    )


def gross_revenue_by_category(category_sales: DataFrame) -> DataFrame:
    """Return gross revenue per category, highest first."""
    return category_revenue(category_sales).orderBy(desc("gross_revenue"), "category")


def average_ticket(sales: DataFrame) -> DataFrame:
    """Return one row with the sales count, total gross revenue and average order value."""
    return sales.agg(
        count("*").alias("total_valid_orders"),
        total("gross_revenue").alias("total_gross_revenue"),
    ).withColumn(
        "avg_ticket", rounded_ratio("total_gross_revenue", "total_valid_orders")
    )
