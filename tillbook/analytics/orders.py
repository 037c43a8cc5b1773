"""Order value statistics and the order funnel."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from tillbook import rules
from tillbook.functions.money import fraction, coalesce_zero, rounded_ratio, sum_amounts
from tillbook.operators.frames import create_small_dataframe
from tillbook.operators.ranks import histogram_median, with_running_totals

BAND_LIMITS = (50, 100, 250, 500, 1000)


def average_ticket_by_month(sales: DataFrame) -> DataFrame:
    """Return the average gross order value per month, in chronological order."""
    avg_ticket = rounded_ratio(F.sum("gross_revenue"), count("*"))
    return (
        sales.groupBy("order_month")
        .agg(avg_ticket.alias("avg_ticket"))
        .orderBy("order_month")
    )


def value_statistics(sales: DataFrame) -> DataFrame:
    """Compute min, max, mean and exact median gross order value per month and overall (``all``)."""
    histogram = (
        sales.withColumn("period", explode(array("order_month", lit("all"))))
        .groupBy("period", "gross_revenue")
        .count()
    )
    gross = col("gross_revenue")
    order_count = col("count")
    return (
        with_running_totals(histogram, "period", "gross_revenue", "count")
        .groupBy("period")
        .agg(
            F.sum(order_count).alias("total_orders"),
            F.min(gross).alias("min_value"),
            F.max(gross).alias("max_value"),
            rounded_ratio(F.sum(gross * order_count), F.sum(order_count)).alias(
                "avg_ticket"
            ),
            histogram_median("gross_revenue", "count").alias("median_value"),
        )
    )


def value_bands(
    sales: DataFrame, limits: Sequence[int | Decimal] = BAND_LIMITS
) -> DataFrame:
    """Aggregate order count and gross revenue by order value band. Lower limits are inclusive."""
    edges = [None, *map(Decimal, limits), None]
    bands = create_small_dataframe(
        sales.sparkSession,
        [(band_id, *bounds) for band_id, bounds in enumerate(pairwise(edges), start=1)],
        "band int, lower_limit decimal(18,2), upper_limit decimal(18,2)",
    )
    band = sum(
        ((col("gross_revenue") >= limit).cast("int") for limit in limits), lit(1)
    )
    band_totals = sales.groupBy(band.alias("band")).agg(
        count("*").alias("total_orders"), *sum_amounts("gross_revenue")
    )
    all_bands = Window.partitionBy()
    return (
        bands.join(band_totals, "band", "left")
        .fillna(0, ["total_orders", "gross_revenue"])
        .withColumns(
            {
                "order_share": fraction(
                    "total_orders", F.sum("total_orders").over(all_bands)
                ),
                "revenue_share": fraction(
                    "gross_revenue", F.sum("gross_revenue").over(all_bands)
                ),
            }
        )
    )


def funnel_by_month(ledger: DataFrame) -> DataFrame:
    """Aggregate monthly orders by outcome: ``sale`` or the first revenue exclusion reason."""
    outcome = (
        when(rules.is_canceled(), "canceled")
        .when(col("status").isNull(), "no_status")
        .when(~col("has_capture"), "not_captured")
        .when(~col("has_items"), "no_items")
        .otherwise("sale")
    )
    monthly_order_count = F.sum("total_orders").over(Window.partitionBy("order_month"))
    return (
        ledger.groupBy("order_month", outcome.alias("outcome"))
        .agg(
            count("*").alias("total_orders"),
            coalesce_zero(F.sum("gross_revenue")).alias("item_value"),
        )
        .withColumn("order_share", fraction("total_orders", monthly_order_count))
    )
