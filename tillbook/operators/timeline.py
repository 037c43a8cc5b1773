"""Operators for time series already aggregated to one row per day or month.

Their size depends on the date range rather than the data volume, so a single partition is safe.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    when,
)


def time_series_window(period_col: str) -> WindowSpec:
    """Return an unpartitioned window ordered by ``period_col``."""
    return Window.orderBy(period_col)


def fill_gaps(df: DataFrame, period_col: str, unit: str) -> DataFrame:
    """Add a zero-filled row for each ``day`` or ``month`` missing between the first and last."""
    gap_end = coalesce(
        date_sub(lead(period_col).over(time_series_window(period_col)), 1),
        col(period_col),
    )
    periods = sequence(period_col, "_until", expr(f"INTERVAL 1 {unit}"))
    filled = df.withColumn("_until", gap_end).withColumn("_period", explode(periods))
    is_original = col("_period") == col(period_col)
    measure_cols = [name for name in df.columns if name != period_col]
    return filled.select(
        col("_period").alias(period_col),
        *(
            when(is_original, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )


def with_effective_date(
    df: DataFrame, date_col: str, versions: DataFrame, effective_col: str
) -> DataFrame:
    """Add the latest ``effective_col`` date in ``versions`` on or before each row's ``date_col``.

    Rows that predate every version are dropped. The as-of match is computed once per calendar day,
    which turns a range join into an equi-join against a table bounded by the date range.
    """
    date_lookup = (
        df.select(date_col)
        .unionByName(
            versions.select(col(effective_col).alias(date_col), effective_col),
            allowMissingColumns=True,
        )
        .groupBy(date_col)
        .agg(F.max(effective_col).alias(effective_col))
        .withColumn(
            effective_col, F.max(effective_col).over(time_series_window(date_col))
        )
        .filter(col(effective_col).isNotNull())
    )
    return df.join(broadcast(date_lookup), date_col)
