"""Exact ranks and medians of large groups, without sorting a group in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, when

from tillbook.session import materialize

# A bucket spans values within 0.4% of each other; all of decimal(38,2) fits in 43,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def with_running_totals(
    histogram: DataFrame, group_col: str, value_col: str, *weight_cols: str
) -> DataFrame:
    """Add exact running totals to a histogram with one row per non-null group and value.

    Each weight column gets ``<weight>_below``, its sum over the group's smaller values, and
    ``<weight>_total``, its sum over the whole group. Values are split into narrow log-scale buckets
    that are summed in parallel, so only a group's bucket totals are combined in a single task.
    """
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = materialize(histogram.withColumn("_band", bucket))

    group_window = Window.partitionBy(group_col)
    bucket_totals = bucketed.groupBy(group_col, "_band").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets = bucket_totals.select(
        group_col,
        "_band",
        *(
            _before(name, group_window.orderBy("_band")).alias(f"{name}_below")
            for name in weight_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in weight_cols
        ),
    )

    bucket_window = Window.partitionBy(group_col, "_band").orderBy(value_col)
    running_totals = {
        f"{name}_below": col(f"{name}_below") + _before(name, bucket_window)
        for name in weight_cols
    }
    return (
        bucketed.join(offsets, [group_col, "_band"])
        .withColumns(running_totals)
        .drop("_band")
    )


def _before(weight_col: str, window: WindowSpec) -> Column:
    return F.sum(weight_col).over(window) - col(weight_col)


def histogram_median(value_col: str, count_col: str) -> Column:
    """Return an exact median aggregate for a histogram with running totals of ``count_col``."""
    count_below = col(f"{count_col}_below")
    total = col(f"{count_col}_total")
    middle_value = when(
        (2 * count_below <= total) & (2 * (count_below + col(count_col)) >= total),
        col(value_col),
    )
    return (F.min(middle_value) + F.max(middle_value)).cast("double") / 2
