"""Deduplicate rows by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def nulls_last_sort_key(columns: list[str]) -> Column:
    """Build a struct that sorts by ``columns`` in order, with nulls last."""
    fields = []
    for name in columns:
        fields += [col(name).isNull().alias(f"{name}_is_null"), col(name)]
    return struct(*fields)


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the smallest row per key, compared column by column with nulls last.

    The exports do not enforce unique keys, so an ID may repeat. Partial aggregation means each
    task shuffles only one row per key, regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        F.min(nulls_last_sort_key(value_cols)).alias("row")
    )
    return deduplicated.select(
        *(name if name in keys else f"row.{name}" for name in df.columns)
    )
