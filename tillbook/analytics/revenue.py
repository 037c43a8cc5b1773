"""Revenue rollups, trends, anomalies and refund metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lag,
    lit,
    stddev_samp,
    substring_index,
    trunc,
    when,
)

from tillbook.functions.aggregates import sum_counts
from tillbook.functions.dates import month_label, calendar_months_between
from tillbook.functions.money import fraction, percentage, total, sum_amounts
from tillbook.marts.revenue import customer_periods
from tillbook.operators.frames import create_small_dataframe, union_all
from tillbook.operators.joins import salted_lookup_join
from tillbook.operators.timeline import fill_gaps, time_series_window
from tillbook.staging.orders import REVENUE_COLUMNS


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up orders, exact distinct customers and revenue by month, by year and overall."""
    period_totals = (
        sales.groupBy("order_month", "customer_id")
        .agg(count("*").alias("total_orders"), *sum_amounts(*REVENUE_COLUMNS))
        .withColumn("order_year", substring_index("order_month", "-", 1))
        .rollup("order_year", "order_month")
        .agg(
            *sum_counts("total_orders"),
            count_distinct("customer_id").alias("total_customers"),
            *sum_amounts(*REVENUE_COLUMNS),
        )
    )
    zero_total_row = create_small_dataframe(
        sales.sparkSession, [(0,)], "total_orders bigint"
    )
    month = col("order_month")
    year = col("order_year")
    level = (
        when(month.isNotNull(), "month")
        .when(year.isNotNull(), "year")
        .otherwise("total")
    )
    return (
        union_all([period_totals, zero_total_row])
        .groupBy(
            level.alias("level"), coalesce(month, year, lit("all")).alias("period")
        )
        .agg(
            *sum_counts("total_orders", "total_customers"),
            *sum_amounts(*REVENUE_COLUMNS),
        )
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Compute net revenue per calendar month, with year-over-year change and year-to-date total."""
    monthly_sales = sales.groupBy(trunc("order_date", "month").alias("month"))
    net = col("net_revenue")
    prior_year_net = col("prior_year_net")
    return (
        fill_gaps(monthly_sales.agg(*sum_amounts("net_revenue")), "month", "month")
        .withColumn("prior_year_net", lag(net, 12).over(time_series_window("month")))
        .select(
            month_label("month").alias("order_month"),
            net,
            prior_year_net,
            percentage(net - prior_year_net, prior_year_net, 2).alias("yoy_pct"),
            F.sum(net)
            .over(Window.partitionBy(F.year("month")).orderBy("month"))
            .alias("year_to_date_net"),
        )
    )


def daily_anomalies(
    sales: DataFrame, baseline_days: int = 28, max_z: float = 3.0
) -> DataFrame:
    """Flag calendar days whose net revenue has an absolute z-score above ``max_z``.

    The z-score is computed against the preceding ``baseline_days`` days.
    """
    daily = fill_gaps(
        sales.groupBy("order_date").agg(*sum_amounts("net_revenue")),
        "order_date",
        "day",
    )
    baseline = time_series_window("order_date").rowsBetween(-baseline_days, -1)
    is_full_window = count("*").over(baseline) == baseline_days
    mean = F.sum("net_revenue").over(baseline).cast("double") / baseline_days
    z_score = fraction(col("net_revenue") - col("baseline_mean"), "baseline_stddev")
    anomaly = (
        when(z_score > max_z, "spike").when(z_score < -max_z, "drop").otherwise("none")
    )
    return daily.withColumns(
        {
            "baseline_mean": when(is_full_window, mean),
            "baseline_stddev": when(
                is_full_window, stddev_samp("net_revenue").over(baseline)
            ),
        }
    ).withColumns({"z_score": z_score, "anomaly": anomaly})


def new_vs_returning(valid_orders: DataFrame) -> DataFrame:
    """Split monthly sales between customers acquired that month and returning customers."""
    is_new = col("order_month") == col("first_period")
    return (
        customer_periods(valid_orders, "order_month")
        .filter(col("total_orders") > 0)
        .groupBy(
            "order_month",
            when(is_new, "new").otherwise("returning").alias("customer_type"),
        )
        .agg(
            count("*").alias("total_customers"),
            *sum_counts("total_orders"),
            *sum_amounts("gross_revenue", "net_revenue"),
        )
    )


def refund_impact(sales: DataFrame) -> DataFrame:
    """Compute refunds as a percentage of each month's gross revenue."""
    return (
        sales.groupBy("order_month")
        .agg(
            count("*").alias("total_orders"),
            count_if(col("total_refunds") > 0).alias("refunded_orders"),
            *sum_amounts("gross_revenue", "total_refunds"),
        )
        .withColumn("refund_pct", percentage("total_refunds", "gross_revenue", 1))
    )


def refund_lag(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute cumulative refunds by order month and calendar months since the order."""
    monthly_gross = sales.groupBy("order_month").agg(*sum_amounts("gross_revenue"))
    valid_refunds = refunds.dropna(subset=["refund_date", "amount"])
    by_month = Window.partitionBy("order_month").orderBy("lag_months")
    return (
        salted_lookup_join(
            valid_refunds,
            sales.select("order_id", "order_date", "order_month"),
            "order_id",
        )
        .groupBy(
            "order_month",
            calendar_months_between("refund_date", "order_date").alias("lag_months"),
        )
        .agg(count("*").alias("refund_count"), total("amount").alias("refund_amount"))
        .withColumn("cumulative_amount", F.sum("refund_amount").over(by_month))
        .join(monthly_gross, "order_month", "left")
        .withColumn("cumulative_share", fraction("cumulative_amount", "gross_revenue"))
        .drop("gross_revenue")
    )


def revenue_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube over month, country and category from sales with a ``primary_category`` column.

    ``grouping_code`` is a bitmask of the rolled-up dimensions: month (4), country (2) and
    category (1). Sales are pre-aggregated per customer to limit skew from high-volume accounts.
    Each customer has one country, so distinct counts are additive across countries and the
    grouping sets only need to expand rows for the other two dimensions.
    """
    revenue_aggs = sum_amounts("gross_revenue", "net_revenue")
    grouping_code = 4 * grouping("order_month") + grouping("primary_category")
    grouping_sets = [
        ["order_month", "primary_category"],
        ["order_month"],
        ["primary_category"],
        [],
    ]
    country_totals = (
        sales.groupBy("customer_id", "order_month", "primary_category")
        .agg(count("*").alias("total_orders"), *revenue_aggs)
        .join(customers, "customer_id", "left")
        .groupingSets(
            [["country", *cols] for cols in grouping_sets], "country", *grouping_sets[0]
        )
        .agg(
            grouping_code.alias("code"),
            *sum_counts("total_orders"),
            count_distinct("customer_id").alias("total_customers"),
            *revenue_aggs,
        )
    )
    country_bit = col("country_code")
    return (
        country_totals.withColumn("country_code", explode(lit([0, 2])))
        .groupBy(
            (col("code") + country_bit).alias("grouping_code"),
            "order_month",
            when(country_bit == 0, col("country")).alias("country"),
            "primary_category",
        )
        .agg(*sum_counts("total_orders", "total_customers"), *revenue_aggs)
    )
