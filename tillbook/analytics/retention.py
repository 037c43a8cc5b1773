"""Customer retention, churn and repurchase metrics.

Sales are reduced to one row per customer and day or month before applying per-customer windows,
so window partition size is bounded by the date range rather than by a customer's order count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    median,
    struct,
    trunc,
    when,
)

from tillbook.functions.dates import (
    days_until,
    month_label,
    month_start,
    calendar_months_between,
)
from tillbook.functions.money import fraction, sum_amounts
from tillbook.marts.revenue import customer_periods
from tillbook.operators.timeline import fill_gaps, time_series_window

ACTIVITY_WINDOWS = (1, 7, 30, 90)


def _distinct_active_periods(sales: DataFrame, period: Column) -> DataFrame:
    return sales.select("customer_id", period.alias("period")).distinct()


def _customer_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("period")


def churn_by_month(sales: DataFrame) -> DataFrame:
    """Count first-time, retained, reactivated and churned customers per calendar month."""
    gap = col("gap")
    monthly_counts = (
        _distinct_active_periods(sales, trunc("order_date", "month"))
        .withColumn(
            "gap",
            calendar_months_between("period", lag("period").over(_customer_window())),
        )
        .groupBy("period")
        .agg(
            count("*").alias("active"),
            count_if(gap.isNull()).alias("first_time"),
            count_if(gap == 1).alias("retained"),
            count_if(gap > 1).alias("reactivated"),
        )
    )
    previous_active = lag("active", default=0).over(time_series_window("period"))
    churned = previous_active - col("retained")
    return fill_gaps(monthly_counts, "period", "month").select(
        month_label("period").alias("order_month"),
        *monthly_counts.columns[1:],
        churned.alias("churned"),
        fraction(churned, previous_active).alias("churn_rate"),
    )


def cohort_retention(valid_orders: DataFrame) -> DataFrame:
    """Compute each monthly cohort's retention and net revenue by months since acquisition."""
    cohort_age = calendar_months_between(
        month_start("order_month"), month_start("cohort_month")
    )
    by_cohort = Window.partitionBy("cohort_month").orderBy("order_month")
    cohort_size = first("with_valid_order").over(by_cohort)
    return (
        customer_periods(valid_orders, "order_month")
        .groupBy(col("first_period").alias("cohort_month"), "order_month")
        .agg(
            count("*").alias("with_valid_order"),
            count_if(col("total_orders") > 0).alias("active_customers"),
            *sum_amounts("net_revenue"),
        )
        .select(
            "cohort_month",
            cohort_age.alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            fraction("active_customers", cohort_size).alias("retention"),
            "net_revenue",
            F.sum("net_revenue").over(by_cohort).alias("cumulative_net"),
        )
        .filter(col("active_customers") > 0)
    )


def rolling_active(
    sales: DataFrame, window_days: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Compute exact distinct buyer counts over each trailing window for every calendar day.

    Each purchase starts an activity interval that ends when the window expires or the customer
    buys again. A customer's intervals never overlap, so a running sum of starts (+1) and ends (-1)
    gives the distinct count without exploding each sale into one row per day of the window.
    """
    days_to_next_purchase = datediff(lead("period").over(_customer_window()), "period")
    intervals = (
        _distinct_active_periods(sales, col("order_date"))
        .withColumn("length", least(days_to_next_purchase, lit(max(window_days))))
        .groupBy("period", "length")
        .count()
        .withColumn("window", explode(lit(list(window_days))))
    )
    start_event = struct(
        col("period").alias("activity_date"), col("count").alias("change")
    )
    end_event = struct(
        date_add("period", least("length", "window")).alias("activity_date"),
        (-col("count")).alias("change"),
    )
    columns = {days: f"active_{days}d" for days in window_days}
    day = col("activity_date")
    daily_deltas = (
        intervals.select("window", inline(array(start_event, end_event)))
        .groupBy(day)
        .agg(
            bool_or(col("change") > 0).alias("has_sale"),
            *(
                F.sum(when(col("window") == days, col("change")).otherwise(0)).alias(
                    name
                )
                for days, name in columns.items()
            ),
        )
        .withColumn(
            "last_sale", F.max(when(col("has_sale"), day)).over(Window.partitionBy())
        )
        .filter(day <= col("last_sale"))
        .select(day, *columns.values())
    )
    return fill_gaps(daily_deltas, "activity_date", "day").withColumns(
        {
            name: F.sum(name).over(time_series_window("activity_date"))
            for name in columns.values()
        }
    )


def repurchase_intervals(sales: DataFrame, as_of: date) -> DataFrame:
    """Summarize the intervals between purchase dates for each repeat customer.

    A customer is overdue when the time since their last purchase exceeds twice the median interval.
    """
    return (
        _distinct_active_periods(sales, col("order_date"))
        .withColumn("gap", datediff("period", lag("period").over(_customer_window())))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            days_until(as_of, F.max("period")).alias("days_since_last"),
        )
        .filter(col("purchase_days") > 1)
        .withColumn("is_overdue", col("days_since_last") > 2 * col("median_gap_days"))
    )
