"""SCD Type 2 product history, preserving the versions that a full catalog overwrite would lose."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lag,
    lit,
    max_by,
    struct,
)
from pyspark.sql.types import StructType

from tillbook.incremental.loads import applied_loads, distinct_periods, pending_loads
from tillbook.operators.dedup import deduplicate_by_key
from tillbook.operators.frames import union_all
from tillbook.sources.warehouse import Warehouse

TABLE = "product_history"

_TRACKED_COLUMNS = ("product_name", "category", "list_price")
_HISTORY_SCHEMA = (
    "product_id string, version int, product_name string, category string, "
    "list_price decimal(18,2), valid_from date, valid_to date, is_current boolean"
)


def merge_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge pending snapshots into the history table and return the history.

    A version is closed when its product changes or is missing from a snapshot. All new
    snapshots are merged in one pass, and previously merged snapshots are skipped.
    """
    table = warehouse.table(TABLE)
    table.create(StructType.fromDDL(_HISTORY_SCHEMA))
    if pending_dates := pending_loads(
        table, distinct_periods([snapshots], "snapshot_date")
    ):
        merged = _extend_history(table.read(), snapshots, pending_dates)
        table.replace(merged, loads=applied_loads(table) + pending_dates)
    return table.read()


def _extend_history(
    history: DataFrame, snapshots: DataFrame, dates: list[date]
) -> DataFrame:
    """Close open versions, add an interval per new row, and merge adjacent unchanged intervals."""
    closed_history = history.withColumn("valid_to", coalesce("valid_to", lit(dates[0])))
    snapshot_date = col("snapshot_date")
    next_snapshot_date = get(
        lit(dates), array_position(lit(dates), snapshot_date).cast("int")
    )
    snapshot_rows = deduplicate_by_key(
        snapshots.filter(snapshot_date.isin(dates)), "product_id", "snapshot_date"
    )
    intervals = union_all(
        [
            closed_history,
            snapshot_rows.withColumns(
                {"valid_from": snapshot_date, "valid_to": next_snapshot_date}
            ),
        ]
    )

    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    tracked_values = struct(*_TRACKED_COLUMNS)
    continues_version = lag(tracked_values).over(product_window).eqNullSafe(
        tracked_values
    ) & (lag("valid_to").over(product_window) == col("valid_from"))
    return (
        intervals.withColumn("starts_version", ~continues_version)
        .withColumn(
            "version", count_if("starts_version").over(product_window).cast("int")
        )
        .groupBy("product_id", "version", *_TRACKED_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
