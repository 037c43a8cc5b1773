"""Incremental daily revenue from orders, items, payments and refunds arriving in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillbook import rules
from tillbook.functions.aggregates import sum_counts
from tillbook.functions.money import line_revenue, sum_amounts
from tillbook.operators.dedup import nulls_last_sort_key
from tillbook.operators.frames import union_all
from tillbook.operators.joins import filter_by_keys
from tillbook.session import checkpoint
from tillbook.sources.inputs import ParquetFolder
from tillbook.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, REFUNDS
from tillbook.sources.warehouse import Warehouse
from tillbook.staging.orders import REVENUE_COLUMNS
from tillbook.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream

DAILY_REVENUE = "live_daily_revenue"
COUNTED_ORDERS = "live_counted_orders"


def start_daily_revenue(
    source: ParquetFolder, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains daily sales counts, gross revenue, refunds and net revenue.

    The four input streams are aggregated into one state row per order. When a micro-batch updates
    an order, its previous contribution is subtracted from its previous date and its new values are
    added. The daily totals are committed first, with the batch ID, so a replay never applies a
    delta twice. The counted orders table is sorted and indexed by order ID, so a small batch reads
    only a few of its pages.
    """
    orders = _running_ledger(source, pace)
    orders_table = warehouse.table(COUNTED_ORDERS)
    daily_table = warehouse.table(DAILY_REVENUE)
    orders_table.create(orders.schema)
    daily_table.create(_sum_by_day(_revenue_deltas(orders_table.read(), 1)).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        if daily_table.notes().get("batch_id") != batch_id:
            previous_df = filter_by_keys(orders_table.read(), batch_df, "order_id")
            contributions = [
                daily_table.read(),
                _revenue_deltas(previous_df, -1),
                _revenue_deltas(batch_df, 1),
            ]
            daily_table.replace(
                _sum_by_day(union_all(contributions)), batch_id=batch_id
            )
        orders_table.upsert(batch_df.sortWithinPartitions("order_id"), "order_id")

    return start_stream(orders, "update", write_batch, warehouse, DAILY_REVENUE, pace)


def _running_ledger(source: ParquetFolder, pace: TriggerConfig) -> DataFrame:
    orders, items, payments, refunds = (
        source.stream(spec, batch_bytes=pace.batch_bytes)
        for spec in (ORDERS, ORDER_ITEMS, PAYMENTS, REFUNDS)
    )
    header_sort_key = nulls_last_sort_key(["customer_id", "order_date", "status"])
    event_streams = [
        orders.select("order_id", header_sort_key.alias("header")),
        items.select("order_id", line_revenue().alias("gross_revenue")),
        payments.filter(rules.is_capture()).select("order_id", "payment_status"),
        refunds.select("order_id", col("amount").alias("total_refunds")),
    ]
    return (
        union_all(event_streams)
        .groupBy("order_id")
        .agg(
            F.min("header")["order_date"].alias("order_date"),
            F.min("header")["status"].alias("status"),
            (count("payment_status") > 0).alias("has_capture"),
            (count("gross_revenue") > 0).alias("has_items"),
            *sum_amounts("gross_revenue", "total_refunds"),
        )
        .withColumn("net_revenue", col("gross_revenue") - col("total_refunds"))
    )


def _revenue_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter(rules.is_sale()).select(
        "order_date",
        lit(sign).alias("total_orders"),
        *((sign * col(name)).alias(name) for name in REVENUE_COLUMNS),
    )


def _sum_by_day(df: DataFrame) -> DataFrame:
    daily_totals = df.groupBy("order_date").agg(
        *sum_counts("total_orders"), *sum_amounts(*REVENUE_COLUMNS)
    )
    return daily_totals.filter(col("total_orders") > 0)
