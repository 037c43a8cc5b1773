"""Query entry points that run the streams over a directory of Parquet tables.

Each query processes the files that have arrived since its last run, writes to the warehouse at
``target`` (or a temporary warehouse if omitted), and returns the resulting table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.inputs import ParquetFolder
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import alerts, payments, revenue


def _run_until_caught_up(
    start_query: Callable[[ParquetFolder, Warehouse], StreamingQuery],
    table_name: str,
    source: ParquetFolder,
    target: str | None,
) -> DataFrame:
    warehouse = Warehouse(source.spark, target)
    start_query(source, warehouse).awaitTermination()
    return warehouse.table(table_name).read().drop("batch_id")


def live_captured_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update and return each order's captured total, including late-arriving instalments."""
    source = ParquetFolder(spark, data_dir)
    return _run_until_caught_up(
        payments.start_captured_totals, payments.CAPTURED_TOTALS, source, target
    )


def live_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update and return daily revenue from four independent, possibly out-of-order streams."""
    source = ParquetFolder(spark, data_dir)
    return _run_until_caught_up(
        revenue.start_daily_revenue, revenue.DAILY_REVENUE, source, target
    )


def duplicate_capture_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return an alert for each duplicate capture of the same order and amount."""
    start_query = alerts.start_duplicate_capture_alerts
    source = ParquetFolder(spark, data_dir)
    return _run_until_caught_up(start_query, alerts.DUPLICATE_CAPTURES, source, target)


def canceled_with_capture_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return an alert for each capture on a canceled order, whichever event arrives first."""
    start_query = alerts.start_canceled_with_capture_alerts
    source = ParquetFolder(spark, data_dir)
    return _run_until_caught_up(
        start_query, alerts.CANCELED_WITH_CAPTURE, source, target
    )
