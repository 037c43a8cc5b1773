"""Maintain one row per order, with its current values and the originals from the full export."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillbook.incremental.loads import held_receipts, receipts
from tillbook.operators.dedup import deduplicate_by_key
from tillbook.operators.joins import filter_by_keys
from tillbook.sources.inputs import TableSource
from tillbook.sources.schemas import INCREMENTAL_LOADS, ORDERS
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

TABLE = "current_orders"

_VALUE_COLUMNS = [column for column in ORDERS.columns if column != ORDERS.id_column]


def merge_order_updates(source: TableSource, warehouse: Warehouse) -> DataFrame:
    """Merge all pending loads and return the orders with their change type since the export.

    If a previously merged load has grown or changed, rebuild from the export and replay all loads.
    """
    table = warehouse.table(TABLE)
    updates = source.read(INCREMENTAL_LOADS[ORDERS])
    fingerprints = receipts([updates])
    if not (table.exists() and held_receipts(table).items() <= fingerprints.items()):
        initial_orders = deduplicate_by_key(
            source.read(ORDERS), "order_id"
        ).withColumns(
            {
                "last_load_date": lit(None).cast("date"),
                "original": struct(*_VALUE_COLUMNS),
            }
        )
        table.upsert(initial_orders, "order_id", afresh=True)
    for load_date in sorted(fingerprints.keys() - held_receipts(table).keys()):
        load_df = updates.filter(col("load_date") == load_date)
        merge_load(
            table, load_df, date.fromisoformat(load_date), fingerprints[load_date]
        )

    change_type = (
        when(col("original").isNull(), "inserted")
        .when(col("original") == struct(*_VALUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return table.read().select(
        *ORDERS.columns,
        "last_load_date",
        change_type.alias("change_type"),
        col("original.status").alias("original_status"),
    )


def merge_load(
    table: Table, load_df: DataFrame, load_date: date, fingerprint: str
) -> None:
    """Merge one load. Loads may arrive out of order: an older one never overwrites a newer version."""
    incoming = deduplicate_by_key(load_df.select(*ORDERS.columns), "order_id")
    existing = filter_by_keys(table.read(), load_df, "order_id")
    upserts = (
        incoming.join(
            existing.select("order_id", "last_load_date", "original"),
            "order_id",
            "left",
        )
        .filter(col("last_load_date").isNull() | (col("last_load_date") < load_date))
        .withColumn("last_load_date", lit(load_date))
    )
    table.upsert(
        upserts,
        "order_id",
        receipts=held_receipts(table) | {str(load_date): fingerprint},
    )
