"""Order-independent aggregates that support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    when,
)


def top_by(column: str, measure: str, where: Column | None = None) -> Column:
    """Return the ``column`` value with the largest ``measure``; break ties ascending, nulls last."""
    sort_key = struct(-col(measure), col(column).isNull(), col(column).alias("name"))
    return F.min(sort_key if where is None else when(where, sort_key))["name"]


def concat_distinct(column: str) -> Column:
    """Return the distinct non-null values, sorted and comma-separated; null if there are none."""
    values = sort_array(collect_set(column))
    return when(size(values) > 0, array_join(values, ","))


def sum_counts(*columns: str) -> list[Column]:
    """Sum each count column, keeping its name and defaulting to 0 for empty or all-null input."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]
