"""Cash flow and payment metrics by transaction date, regardless of order status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tillbook import rules
from tillbook.functions.dates import month_label
from tillbook.functions.money import fraction, coalesce_zero, sum_amounts
from tillbook.operators.frames import union_all
from tillbook.operators.timeline import time_series_window


def daily_balance(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute daily captures, refunds and running balance, ignoring null dates and amounts."""
    captured = payments.filter(rules.is_capture()).select(
        col("payment_date").alias("cash_date"), col("amount").alias("captured_amount")
    )
    refunded = refunds.select(
        col("refund_date").alias("cash_date"), col("amount").alias("refunded_amount")
    )
    return (
        union_all([captured.dropna(), refunded.dropna()])
        .groupBy("cash_date")
        .agg(*sum_amounts("captured_amount", "refunded_amount"))
        .withColumn("net_cash", col("captured_amount") - col("refunded_amount"))
        .withColumn(
            "running_balance", F.sum("net_cash").over(time_series_window("cash_date"))
        )
    )


def method_performance(payments: DataFrame) -> DataFrame:
    """Aggregate payment attempts and outcomes by month and payment method.

    The capture rate is ``captured / (captured + failed)``.
    """
    completed_count = col("captured_count") + col("failed_count")
    return (
        payments.groupBy(
            month_label("payment_date").alias("payment_month"), "payment_method"
        )
        .agg(
            count("*").alias("attempts"),
            count_distinct("order_id").alias("order_count"),
            *(
                count_if(col("payment_status") == status).alias(f"{status}_count")
                for status in (rules.CAPTURED, rules.AUTHORIZED, rules.FAILED)
            ),
            coalesce_zero(F.sum(when(rules.is_capture(), col("amount")))).alias(
                "captured_amount"
            ),
        )
        .withColumn("capture_rate", fraction("captured_count", completed_count))
    )
