"""Streams that incrementally update payment tables as new rows and files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook import rules
from tillbook.functions.money import total
from tillbook.operators.joins import filter_by_keys
from tillbook.session import checkpoint
from tillbook.sources.csv_format import (
    ORIGIN_COLUMNS,
    is_malformed,
    parse_lines,
    quarantine_rows,
)
from tillbook.sources.exports import number_lines, stream_lines
from tillbook.sources.inputs import ParquetFolder
from tillbook.sources.schemas import PAYMENTS
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_idempotent,
    start_stream,
)

CAPTURED_TOTALS = "live_captured_totals"
LATEST_PAYMENTS = "live_payments"
PAYMENT_QUARANTINE = "live_payment_quarantine"


def start_captured_totals(
    source: ParquetFolder, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts each order's capture count, total, and first and last dates."""
    totals = (
        source.stream(PAYMENTS, batch_bytes=pace.batch_bytes)
        .filter(rules.is_capture())
        .groupBy("order_id")
        .agg(
            count("*").alias("capture_count"),
            total("amount").alias("total_captured"),
            F.min("payment_date").alias("first_capture_date"),
            F.max("payment_date").alias("last_capture_date"),
        )
    )
    table = warehouse.table(CAPTURED_TOTALS)
    table.create(totals.schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, "order_id")

    return start_stream(totals, "update", write_batch, warehouse, CAPTURED_TOTALS, pace)


def start_csv_payments(
    landing_dir: str, warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that parses CSV exports and upserts the latest valid record per payment.

    Malformed lines are quarantined. The latest record is determined by export date, file name and
    line number, regardless of when the file arrived.
    """
    payments_table = warehouse.table(LATEST_PAYMENTS)
    quarantine_table = warehouse.table(PAYMENT_QUARANTINE)
    origin_schema = StructType.fromDDL(
        "export_date date, file_name string, line_no bigint"
    )
    payments_table.create(StructType([*PAYMENTS.schema, *origin_schema]))
    columns = [*PAYMENTS.columns, *ORIGIN_COLUMNS]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(parse_lines(number_lines(batch_df), PAYMENTS))
        append_idempotent(
            quarantine_table, quarantine_rows(parsed_df, PAYMENTS), batch_id
        )
        valid_df = parsed_df.filter(~is_malformed()).select(columns)
        existing_df = filter_by_keys(payments_table.read(), valid_df, "payment_id")
        latest_df = (
            valid_df.unionByName(existing_df)
            .groupBy("payment_id")
            .agg(max_by(struct(*columns), struct(*ORIGIN_COLUMNS)).alias("winner"))
        )
        payments_table.upsert(
            latest_df.select("winner.*").sortWithinPartitions("payment_id"),
            "payment_id",
        )

    lines = stream_lines(warehouse.spark, landing_dir, PAYMENTS, pace.batch_bytes)
    return start_stream(lines, "append", write_batch, warehouse, LATEST_PAYMENTS, pace)
