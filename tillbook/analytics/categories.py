"""Revenue share, ranking and product concentration by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    row_number,
    when,
)

from tillbook.functions.dates import month_start, calendar_months_between
from tillbook.functions.money import fraction, percentage, total
from tillbook.operators.frames import with_total_row
from tillbook.operators.ranks import with_running_totals
from tillbook.session import checkpoint
from tillbook.staging.questions import category_revenue


def revenue_share(sold_categories: DataFrame) -> DataFrame:
    """Return each category's percentage of gross revenue, plus a grand total row."""
    category_totals = checkpoint(
        with_total_row(category_revenue(sold_categories), "category", "gross_revenue")
    )
    grand_total = category_totals.filter("is_total").select("gross_revenue").scalar()
    return category_totals.withColumn(
        "share_pct", percentage("gross_revenue", grand_total, 1)
    )


def rank_by_month(sold_categories: DataFrame) -> DataFrame:
    """Return each category's monthly revenue rank and share, and its prior calendar month rank."""
    by_month = Window.partitionBy("order_month")
    by_category = Window.partitionBy("category").orderBy("order_month")
    start_date = month_start("order_month")
    is_consecutive = (
        calendar_months_between(start_date, lag(start_date).over(by_category)) == 1
    )
    return (
        category_revenue(sold_categories, "order_month")
        .withColumn(
            "revenue_rank",
            row_number().over(by_month.orderBy(desc("gross_revenue"), "category")),
        )
        .withColumn(
            "revenue_share",
            fraction("gross_revenue", F.sum("gross_revenue").over(by_month)),
        )
        .withColumn(
            "previous_rank", when(is_consecutive, lag("revenue_rank").over(by_category))
        )
    )


def product_concentration(sold_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's top product and the minimum product count for 80% of its revenue.

    The count excludes the lowest-revenue products whose cumulative revenue is at most 20% of
    the category total. Only products with positive revenue are considered.
    """
    revenue_histogram = (
        sold_items.groupBy("product_id")
        .agg(total("revenue").alias("level"))
        .filter(col("level") > 0)
        .join(products, "product_id")
        .groupBy("category", "level")
        .agg(
            count("*").alias("products"),
            total("level").alias("revenue"),
            F.min("product_id").alias("product_id"),
        )
    )
    max_tail_count = expr("(revenue_total - 5 * revenue_below) div (5 * level)")
    excluded_count = least("products", greatest(max_tail_count, lit(0)))
    return (
        with_running_totals(revenue_histogram, "category", "level", "revenue")
        .groupBy("category")
        .agg(
            F.sum("products").alias("product_count"),
            total("revenue").alias("gross_revenue"),
            max_by("product_id", "level").alias("top_product_id"),
            fraction(F.max("level"), F.sum("revenue")).alias("top_product_share"),
            F.sum(col("products") - excluded_count).alias("products_for_80_pct"),
        )
    )
