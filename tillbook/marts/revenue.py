"""The daily and monthly revenue marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_format,
    lag,
    lit,
    month,
    when,
    year,
)

from tillbook import rules
from tillbook.functions.aggregates import sum_counts, top_by
from tillbook.functions.dates import month_label, month_start, week_label, weekday_name
from tillbook.functions.money import percentage, rounded_ratio, total, sum_amounts
from tillbook.operators.timeline import time_series_window
from tillbook.staging.orders import REVENUE_COLUMNS, with_breakdown_rows
from tillbook.staging.questions import category_revenue


def customer_periods(valid_orders: DataFrame, period: str) -> DataFrame:
    """Aggregate sales per customer and day or month with a valid order, adding ``first_period``.

    At this grain, counting distinct customers is a plain count. It also avoids skew in the window:
    even an account that placed a third of all orders is reduced to one row per period.
    """
    return _with_first_period(
        valid_orders.groupBy("customer_id", period).agg(*_sales_aggregates()), period
    )


def _sales_aggregates() -> list[Column]:
    has_items = col("has_items")
    refunds = total(when(has_items, col("total_refunds")))
    return [
        count_if(has_items).alias("total_orders"),
        F.sum("total_items").alias("total_items_sold"),
        total("gross_revenue").alias("gross_revenue"),
        refunds.alias("total_refunds"),
        (total("gross_revenue") - refunds).alias("net_revenue"),
    ]


def _with_first_period(df: DataFrame, period: str) -> DataFrame:
    return df.withColumn(
        "first_period", F.min(period).over(Window.partitionBy("customer_id"))
    )


def _period_totals(
    customer_sales: DataFrame,
    period: str,
    newcomer_counts_as: Column,
    *extra_aggs: Column
) -> DataFrame:
    has_sales = col("total_orders") > 0
    is_new_customer = has_sales & (col(period) == col("first_period"))
    return (
        customer_sales.groupBy(period)
        .agg(
            *sum_counts("total_orders", "total_items_sold"),
            *sum_amounts(*REVENUE_COLUMNS),
            count_if(has_sales).alias("total_customers"),
            F.sum(when(is_new_customer, newcomer_counts_as).otherwise(0)).alias(
                "new_customers"
            ),
            *extra_aggs,
        )
        .filter(has_sales)
        .withColumn("avg_ticket", rounded_ratio("gross_revenue", "total_orders"))
    )


def daily_revenue(valid_orders: DataFrame) -> DataFrame:
    """Return revenue metrics for each day with a sale.

    ``new_customers`` counts first-day sales: two orders on a customer's first day count twice.
    """
    customer_sales = customer_periods(valid_orders, "order_date")
    daily = _period_totals(
        customer_sales, "order_date", newcomer_counts_as=col("total_orders")
    )
    return daily.select(
        "order_date",
        year("order_date").alias("order_year"),
        month_label("order_date").alias("order_month"),
        week_label("order_date").alias("order_week"),
        weekday_name("order_date").alias("day_of_week"),
        *daily.columns[1:],
    )


def top_category(category_sales: DataFrame, key: str, output_column: str) -> DataFrame:
    """Return the highest-revenue category for each ``key`` as ``output_column``."""
    revenue = category_revenue(category_sales, key)
    return revenue.groupBy(key).agg(
        top_by("category", "gross_revenue").alias(output_column)
    )


def monthly_revenue(categorized_ledger: DataFrame) -> DataFrame:
    """Return revenue metrics for each month with a sale, compared with the previous such month."""
    valid_orders = categorized_ledger.filter(rules.is_valid())
    customer_sales = _with_first_period(
        with_breakdown_rows(valid_orders, "categories", "order_month")
        .groupBy("order_month", "customer_id", "category")
        .agg(*_sales_aggregates(), total("revenue").alias("revenue")),
        "order_month",
    )
    top_category_agg = top_by("category", "revenue", where=col("category").isNotNull())
    first_day = month_start("order_month")
    prev_revenue = col("prev_month_net_revenue")
    revenue_diff = col("net_revenue") - prev_revenue
    return (
        _period_totals(
            customer_sales,
            "order_month",
            lit(1),
            top_category_agg.alias("top_category"),
        )
        .withColumn(
            "prev_month_net_revenue",
            lag("net_revenue").over(time_series_window("order_month")),
        )
        .select(
            "order_month",
            year(first_day).alias("order_year"),
            month(first_day).alias("month_number"),
            date_format(first_day, "MMMM").alias("month_name"),
            "total_orders",
            "total_items_sold",
            *REVENUE_COLUMNS,
            prev_revenue,
            revenue_diff.alias("mom_revenue_diff"),
            percentage(revenue_diff, prev_revenue, 2).alias("mom_revenue_pct"),
            "total_customers",
            "new_customers",
            "avg_ticket",
            "top_category",
        )
    )
