"""Query entry points that run the incremental jobs on a directory of raw tables and loads.

Each query refreshes its tables in the warehouse at ``target`` and returns the persisted result.
Without a target, it runs a full build in a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental import changes, current_orders, findings, marts
from tillbook.incremental.product_history import merge_snapshots
from tillbook.sources.inputs import TableSource
from tillbook.sources.schemas import PRODUCT_SNAPSHOTS
from tillbook.sources.warehouse import Warehouse, open_tables


def _refresh_and_read_mart(
    mart: marts.IncrementalMart, source: TableSource, target: str | None
) -> DataFrame:
    warehouse = Warehouse(source.spark, target)
    marts.refresh_marts(source, warehouse, [mart])
    return warehouse.table(mart.name).read()


def merge_order_updates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current version of each order and whether it changed since the full export."""
    source = open_tables(spark, data_dir)
    return current_orders.merge_order_updates(source, Warehouse(spark, target))


def current_fact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the order facts, refreshed as loads insert, update, move or invalidate orders."""
    return _refresh_and_read_mart(
        marts.OrderFacts(), open_tables(spark, data_dir), target
    )


def current_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return daily revenue, recomputing the days affected by late-arriving or changed rows."""
    return _refresh_and_read_mart(
        marts.DailyRevenue(), open_tables(spark, data_dir), target
    )


def current_customer_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return totals per registered customer, upserting the customers affected by each load."""
    source = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, target)
    mart = marts.CustomerSummary(source)
    marts.refresh_marts(source, warehouse, [mart])
    mart.follow_register(warehouse)
    return warehouse.table(mart.name).read()


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each load changed previously reported monthly revenue."""
    return changes.monthly_restatement(open_tables(spark, data_dir))


def product_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of each product's name, category and price."""
    snapshots = open_tables(spark, data_dir).read(PRODUCT_SNAPSHOTS)
    return merge_snapshots(snapshots, Warehouse(spark, target))


def finding_episodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the loads in which each data-quality finding was opened, resolved or reopened."""
    return findings.track_findings(
        open_tables(spark, data_dir), Warehouse(spark, target)
    )
