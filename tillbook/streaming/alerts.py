"""Append-only streaming alerts, each written once by the micro-batch that triggers it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook import rules
from tillbook.functions.money import MONEY_TOTAL
from tillbook.operators.frames import union_all
from tillbook.operators.joins import filter_by_keys
from tillbook.session import checkpoint, shuffle_partitions
from tillbook.sources.inputs import ParquetFolder
from tillbook.sources.schemas import INCREMENTAL_LOADS, ORDERS, PAYMENTS
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_idempotent,
    start_stream,
)

DUPLICATE_CAPTURES = "alerts_duplicate_captures"
CANCELED_WITH_CAPTURE = "alerts_canceled_with_capture"
SEEN_CAPTURES = "live_seen_captures"
SEEN_CANCELLATIONS = "live_seen_cancellations"

_ALERTS_PER_CHUNK = 10_000


def start_duplicate_capture_alerts(
    source: ParquetFolder, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that alerts on each duplicate capture of the same order and amount.

    The streaming state holds one count per order and amount. Each micro-batch emits an alert for
    every occurrence after the last one alerted, up to the updated count.
    """
    duplicate_counts = (
        source.stream(PAYMENTS, batch_bytes=pace.batch_bytes)
        .filter(rules.is_capture())
        .groupBy("order_id", "amount")
        .count()
        .filter("count > 1")
    )
    table = warehouse.table(DUPLICATE_CAPTURES)
    table.create(
        StructType.fromDDL(
            "order_id string, amount decimal(18,2), occurrence bigint, "
            "excess_amount decimal(38,2), batch_id int"
        )
    )
    charge_key = struct("order_id", "amount").alias("charge")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        existing_alerts = filter_by_keys(table.read(), batch_df, "order_id")
        last_alerted = existing_alerts.groupBy(charge_key).agg(
            F.max("occurrence").alias("alerted")
        )
        counts = batch_df.select(charge_key, "count").join(
            last_alerted, "charge", "left"
        )
        append_idempotent(
            table, _one_alert_per_occurrence(counts.fillna({"alerted": 1})), batch_id
        )

    return start_stream(
        duplicate_counts, "update", write_batch, warehouse, DUPLICATE_CAPTURES, pace
    )


def _one_alert_per_occurrence(counts: DataFrame) -> DataFrame:
    """Return one alert row per occurrence from ``alerted + 1`` through ``count``.

    The range is chunked and repartitioned to avoid skew when one charge has many duplicates.
    """
    chunk_start = col("first")
    chunk_starts = sequence(col("alerted") + 1, "count", lit(_ALERTS_PER_CHUNK))
    occurrences = sequence(
        chunk_start, least("count", chunk_start + _ALERTS_PER_CHUNK - 1)
    )
    excess_amount = (col("amount") * (col("occurrence") - 1)).cast(MONEY_TOTAL)
    return (
        counts.filter("count > alerted")
        .withColumn("first", explode(chunk_starts))
        .repartition(shuffle_partitions(counts.sparkSession), "charge", chunk_start)
        .select("charge.*", explode(occurrences).alias("occurrence"))
        .withColumn("excess_amount", excess_amount)
    )


def start_canceled_with_capture_alerts(
    source: ParquetFolder, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that alerts on each capture for an order that was ever marked canceled.

    Previously seen captures and cancellations are persisted in warehouse tables. Each micro-batch
    is deduplicated before any other shuffle, and no step collects all of an order's captures in one
    task. Alerts are written first, so a replayed batch cannot lose alerts by treating its own rows
    as already seen.
    """
    orders = source.stream(
        ORDERS, INCREMENTAL_LOADS[ORDERS], batch_bytes=pace.batch_bytes
    )
    payments = source.stream(
        PAYMENTS, INCREMENTAL_LOADS[PAYMENTS], batch_bytes=pace.batch_bytes
    )
    cancellations = orders.filter(rules.is_canceled()).select("order_id")
    captures = payments.filter(rules.is_capture()).select(
        "order_id", "payment_id", "amount"
    )
    events = union_all(
        [captures, cancellations.withColumn("is_cancellation", lit(True))]
    )

    alerts = warehouse.table(CANCELED_WITH_CAPTURE)
    seen_captures = warehouse.table(SEEN_CAPTURES)
    seen_cancellations = warehouse.table(SEEN_CANCELLATIONS)
    for table, df in (
        (alerts, captures),
        (seen_captures, captures),
        (seen_cancellations, cancellations),
    ):
        table.create(df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        old_captures = seen_captures.read().drop("batch_id")
        old_cancellations = filter_by_keys(
            seen_cancellations.read(), batch_df, "order_id"
        ).drop("batch_id")
        batch_captures = batch_df.filter("is_cancellation is null").select(
            captures.columns
        )
        matched_captures = filter_by_keys(old_captures, batch_captures, "payment_id")
        new_captures = checkpoint(batch_captures.subtract(matched_captures))
        new_cancellations = checkpoint(
            batch_df.filter("is_cancellation")
            .select("order_id")
            .subtract(old_cancellations)
        )
        new_capture_alerts = filter_by_keys(
            new_captures, old_cancellations.union(new_cancellations), "order_id"
        )
        append_idempotent(
            alerts,
            new_capture_alerts.union(
                filter_by_keys(old_captures, new_cancellations, "order_id")
            ),
            batch_id,
        )
        for table, df in (
            (seen_captures, new_captures),
            (seen_cancellations, new_cancellations),
        ):
            append_idempotent(table, df.sortWithinPartitions("order_id"), batch_id)

    return start_stream(
        events, "append", write_batch, warehouse, CANCELED_WITH_CAPTURE, pace
    )
