"""The customer mart."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillbook import rules
from tillbook.functions.aggregates import sum_counts, top_by
from tillbook.functions.dates import days_until
from tillbook.functions.money import coalesce_zero, percentage, rounded_ratio, total
from tillbook.staging.orders import REVENUE_COLUMNS, with_breakdown_rows

_ORDER_COUNTS = ["total_valid_orders", "total_canceled_orders"]


def customer_totals(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add order counts, first and last sale date and revenue to each row of ``customers``."""
    return _join_to_customers(
        customers,
        _order_metrics(ledger).groupBy("customer_id").agg(*_customer_aggregates()),
    )


def buyer_profiles(detailed_ledger: DataFrame) -> DataFrame:
    """Compute totals and favorites for every customer with an order, registered or not.

    The favorites are the category with the most revenue and the payment method with the most
    ``captures`` on valid orders. A null payment method is included in the ranking.
    """
    metrics = _order_metrics(detailed_ledger)
    for breakdown in ("categories", "methods"):
        metrics = metrics.withColumn(breakdown, when(rules.is_valid(), col(breakdown)))
        metrics = with_breakdown_rows(metrics, breakdown, "customer_id")
    aggs = [
        *_customer_aggregates(),
        total("revenue").alias("revenue"),
        *sum_counts("captures"),
    ]
    top_category = top_by("category", "revenue", where=col("category").isNotNull())
    top_method = top_by("payment_method", "captures", where=col("captures") > 0)
    return (
        metrics.groupBy("customer_id", "category", "payment_method")
        .agg(*aggs)
        .groupBy("customer_id")
        .agg(
            *aggs,
            top_category.alias("favorite_category"),
            top_method.alias("favorite_payment_method"),
        )
    )


def _order_metrics(ledger: DataFrame) -> DataFrame:
    def when_sale(name: str) -> Column:
        return when(rules.is_sale(), col(name))

    return ledger.withColumns(
        {
            "total_valid_orders": rules.is_sale().cast("int"),
            "total_canceled_orders": rules.is_canceled().cast("int"),
            "first_order_date": when_sale("order_date"),
            "last_order_date": when_sale("order_date"),
            **{name: when_sale(name) for name in REVENUE_COLUMNS},
        }
    )


def _customer_aggregates() -> list[Column]:
    return [
        *sum_counts(*_ORDER_COUNTS),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        *(total(name).alias(name) for name in REVENUE_COLUMNS),
    ]


def _join_to_customers(customers: DataFrame, customer_metrics: DataFrame) -> DataFrame:
    return (
        customers.join(customer_metrics, "customer_id", "left")
        .fillna(0, _ORDER_COUNTS)
        .withColumns({name: coalesce_zero(name) for name in REVENUE_COLUMNS})
    )


def customer_summary(
    customers: DataFrame,
    detailed_ledger: DataFrame,
    as_of: date,
    is_stored: bool = False,
) -> DataFrame:
    """Return one row per registered customer, including those with no purchases.

    Day counts are relative to ``as_of``. The cancel rate is canceled orders as a percentage of
    sales plus canceled orders; unpaid orders are excluded from both.

    A persisted ledger (``is_stored``) is cheap to rescan, so totals are aggregated separately from
    the favorites to avoid widening the shuffled rows for each category and payment method.
    """
    profiles = buyer_profiles(detailed_ledger)
    if is_stored:
        favorites = profiles.select(
            "customer_id", "favorite_category", "favorite_payment_method"
        )
        summary = customer_totals(customers, detailed_ledger).join(
            favorites, "customer_id", "left"
        )
    else:
        summary = _join_to_customers(customers, profiles)
    num_sales = col("total_valid_orders")
    num_canceled = col("total_canceled_orders")
    recency = days_until(as_of, "last_order_date")
    return summary.select(
        "customer_id",
        "customer_name",
        "country",
        "signup_date",
        num_sales,
        num_canceled,
        percentage(num_canceled, num_sales + num_canceled, 2)
        .cast("decimal(5,2)")
        .alias("cancel_rate"),
        "first_order_date",
        "last_order_date",
        recency.alias("days_since_last_order"),
        days_until(as_of, "signup_date").alias("days_as_customer"),
        *REVENUE_COLUMNS,
        coalesce_zero(rounded_ratio("gross_revenue", num_sales)).alias("avg_ticket"),
        "favorite_category",
        "favorite_payment_method",
        recency.alias("rfm_recency_days"),
        num_sales.alias("rfm_frequency"),
        col("net_revenue").alias("rfm_monetary"),
    )
