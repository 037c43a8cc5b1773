"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, greatest, lit, when

from tillbook.functions.dates import days_until
from tillbook.functions.money import MONEY_TOTAL, total
from tillbook.operators.ranks import with_running_totals
from tillbook.session import materialize

SCORE_LEVELS = 5


def rfm_measures(customers: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    """Compute days since the last sale, sale count and net revenue for each registered buyer."""
    buyers = sales.groupBy("customer_id").agg(
        days_until(as_of, F.max("order_date")).alias("recency_days"),
        count("*").alias("frequency"),
        total("net_revenue").alias("monetary"),
    )
    return buyers.join(customers.select("customer_id"), "customer_id")


def rfm_segments(measures: DataFrame) -> DataFrame:
    """Score each measure from 1 to 5 by the share of customers who rank strictly lower.

    Ties get the same score, so each score is defined by its minimum value. These thresholds
    (at most 15) are computed exactly, collected to the driver and applied as literals.
    """
    measures = materialize(measures)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    histogram = (
        measures.select(
            *(metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], None, "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    thresholds = (
        with_running_totals(histogram, "name", "merit", "count")
        .groupBy(
            "name",
            expr(f"1 + {SCORE_LEVELS} * count_below div count_total").alias("score"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in thresholds:
        scores[name] = greatest(scores[name], when(metrics[name] >= threshold, score))
    return measures.withColumns(scores).withColumn("segment", concat_ws("", *scores))
