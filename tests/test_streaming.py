"""Tests that streams match batch results regardless of arrival order, batch size and restarts."""

import os
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.shops import add_rows, paid_orders, write_export, write_tables
from tillbook.sources.inputs import ParquetFolder
from tillbook.streaming import alerts, payments, queries
from tillbook.streaming.runner import TriggerConfig


def test_interval_trigger_keeps_ingesting_new_files(spark, tmp_path, warehouse):
    def add_capture_file(staging_dir: str) -> None:
        add_rows(
            tmp_path / staging_dir,
            raw_payments=[("y", "o", None, None, "captured", "5")],
        )
        (staged_file,) = (tmp_path / staging_dir / "raw_payments.parquet").iterdir()
        staged_file.rename(
            tmp_path / "shop" / "raw_payments.parquet" / staged_file.name
        )

    source = ParquetFolder(spark, write_tables(tmp_path / "shop"))
    stream = payments.start_captured_totals(
        source, warehouse, TriggerConfig(interval="100 milliseconds")
    )
    try:
        for capture_count in (1, 2):
            add_capture_file(f"upload {capture_count}")
            stream.processAllAvailable()
            totals_df = warehouse.table(payments.CAPTURED_TOTALS).read()
            assert collect_sorted_rows(totals_df) == [
                ("o", capture_count, 5 * capture_count, None, None)
            ]
    finally:
        stream.stop()


def test_late_arriving_order_row_redates_or_retracts_sale(spark, tmp_path, warehouse):
    tables = paid_orders(
        ("moved", "c", "2026-01-05", "10"), ("gone", "c", "2026-01-06", "20")
    )
    data_dir = write_tables(tmp_path / "shop", **tables)
    assert queries.live_daily_revenue(spark, data_dir, warehouse.path).count() == 2
    add_rows(
        data_dir,
        raw_orders=[
            ("moved", "c", "2026-01-01", "delivered", None),
            ("gone", "c", "2026-01-06", "canceled", None),
        ],
    )
    daily_revenue_df = queries.live_daily_revenue(spark, data_dir, warehouse.path)
    assert collect_sorted_rows(daily_revenue_df) == [(date(2026, 1, 1), 1, 10, 0, 10)]


def test_duplicate_alerts_are_emitted_in_arrival_batch(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(alerts, "_ALERTS_PER_CHUNK", 2)
    for _ in range(2):
        add_rows(tmp_path, raw_payments=[("y", "o", None, None, "captured", None)] * 5)
    source = ParquetFolder(spark, str(tmp_path))
    alerts.start_duplicate_capture_alerts(
        source, warehouse, TriggerConfig(batch_bytes=1)
    ).awaitTermination()
    alerts_df = (
        warehouse.table(alerts.DUPLICATE_CAPTURES)
        .read()
        .select("occurrence", "batch_id")
    )
    assert collect_sorted_rows(alerts_df) == [
        (n, 0 if n <= 5 else 1) for n in range(2, 11)
    ]


def test_csv_payments_keep_latest_record_regardless_of_arrival_order(
    spark, tmp_path, warehouse
):
    def ingest_and_collect() -> list[tuple]:
        payments.start_csv_payments(
            str(tmp_path / "landing"), warehouse
        ).awaitTermination()
        latest_df = warehouse.table(payments.LATEST_PAYMENTS).read()
        return collect_sorted_rows(
            latest_df.selectExpr("payment_id", "amount", "month(export_date)")
        )

    # The malformed lines are synthetic test data.
    may_files = {
        "payments 10.csv": "header\na,o,,,,1\nb,o,,,,1\nb,o,,,,2\n",
        "payments 9.csv": 'header\na,o,,,,"3.5"\n\nb,o,,,,4.001\n',
        "payments x.csv": "header\na,o,,,,9\n",
    }
    write_export(tmp_path / "landing", "2026-05-01", may_files)
    write_export(
        tmp_path / "landing", "backup", {"payments 1.csv": "header\nz,o,,,,9\n"}
    )
    assert ingest_and_collect() == [("a", Decimal("3.5"), 5), ("b", 2, 5)]

    april_files = {"payments 1.csv": "header\na,o,,,,7\nc,o,,,,8\nd,,,,,9\n"}
    export_dir = Path(write_export(tmp_path / "landing", "2026-04-01", april_files))
    os.utime(export_dir / "payments 1.csv", (10**9, 10**9))
    assert ingest_and_collect() == [("a", Decimal("3.5"), 5), ("b", 2, 5), ("c", 8, 4)]
    quarantine_df = warehouse.table(payments.PAYMENT_QUARANTINE).read()
    assert collect_sorted_rows(
        quarantine_df.select("file_name", "line_no", "reason")
    ) == [
        ("payments 1.csv", 4, "required"),
        ("payments 9.csv", 4, "type"),
    ]
