"""Approximate dashboard metrics from fixed-size sketches, which avoid shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    xxhash64,
)

from tillbook.functions.aggregates import sum_counts
from tillbook.operators.joins import lookup_join
from tillbook.session import materialize

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the group's order count divided by this value.
_QUANTILE_ACCURACY = 1000
# Enough counters to keep each product's count error below 0.05% of the month's order lines.
_TRACKED_PRODUCTS = 6000


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the sale count and a mergeable HyperLogLog sketch of customers for each day.

    Customer IDs are hashed first because the sketch ignores empty strings.
    """
    return sales.groupBy("order_date").agg(
        count("*").alias("total_orders"),
        hll_sketch_agg(xxhash64("customer_id"), _HLL_LOG_REGISTERS).alias("customers"),
    )


def distinct_customers(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per day, month, year and overall."""
    periods = {
        "day": date_format("order_date", "yyyy-MM-dd"),
        "month": date_format("order_date", "yyyy-MM"),
        "year": date_format("order_date", "yyyy"),
        "total": lit("all"),
    }
    levels = [
        struct(lit(level).alias("level"), period.alias("period"))
        for level, period in periods.items()
    ]
    estimate = hll_sketch_estimate(hll_union_agg("customers"))
    return (
        daily_sketches.select("*", inline(array(*levels)))
        .groupBy("level", "period")
        .agg(*sum_counts("total_orders"), estimate.alias("approx_customers"))
    )


def order_value_quantiles(
    sales: DataFrame, customers: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate gross order value percentiles per country. Unknown customers have a null country.

    The sketch operates on doubles, so each estimate is joined back to the sales to recover an
    actual order's decimal value.
    """
    countries = customers.select("customer_id", "country")
    order_values = materialize(
        lookup_join(sales, countries, "customer_id", how="left").select(
            "country", "gross_revenue"
        )
    )
    group_key = struct("country").alias("group")
    gross_double = col("gross_revenue").cast("double")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(gross_double, probabilities, _QUANTILE_ACCURACY)
    estimates = materialize(
        order_values.groupBy(group_key)
        .agg(
            count("*").alias("total_orders"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "group",
            "total_orders",
            explode("quantiles").alias("percentile", "estimate"),
        )
    )
    exact_values = order_values.groupBy(group_key, gross_double.alias("estimate"))
    return estimates.join(
        exact_values.agg(F.min("gross_revenue").alias("order_value")),
        ["group", "estimate"],
    ).select("group.country", "percentile", "total_orders", "order_value")


def dominant_products(sold_items: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return products whose estimated share of a month's order lines is at least ``min_share``.

    Given the sketch's error bound, the default includes all products above 0.5% and none
    below 0.4%.
    """
    max_heavy_hitters = int(1 / min_share) + 1
    top_k = expr(
        f"approx_top_k(product_id, {2 * max_heavy_hitters}, {_TRACKED_PRODUCTS})"
    )
    return (
        sold_items.groupBy("order_month")
        .agg(count("*").alias("month_lines"), top_k.alias("top"))
        .select("*", inline("top").alias("product_id", "approx_lines"))
        .filter(col("approx_lines") >= min_share * col("month_lines"))
        .select("order_month", "product_id", "month_lines", "approx_lines")
    )
