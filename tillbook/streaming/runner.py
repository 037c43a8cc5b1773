"""Helpers for running streaming queries with checkpointed progress and state."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

# Unbounded state would outgrow the JVM heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limit and trigger interval for a stream.

    Without an ``interval`` (e.g. ``"1 minute"``), a stream processes all available data and stops.
    """

    batch_bytes: int = 16 * 2**30
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def start_stream(
    df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start the named stream or resume from its checkpoint. ``write_batch`` must be idempotent."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        return writer.start(checkpointLocation=f"{warehouse.path}/streams/{name}")
    finally:
        for key in unset_keys:
            conf.unset(key)


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append rows tagged with ``batch_id``, skipping a replay of the last appended batch."""
    if table.notes().get("batch_id") == batch_id:
        # Spark commits a micro-batch's state only if it is fully consumed, so run a no-op write.
        df.write.format("noop").mode("append").save()
    else:
        table.append(df.withColumn("batch_id", lit(batch_id)), batch_id=batch_id)
