"""Tests for the stored output and validation of the layer, report and correction jobs."""

from collections import Counter
from dataclasses import replace
from datetime import date
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.shops import paid_orders, write_tables
from tillbook.marts import queries as marts
from tillbook.marts.definitions import DAILY, FACTS
from tillbook.plans import queries as plans
from tillbook.plans import trusted_layer
from tillbook.quality import payments
from tillbook.quality import queries as quality
from tillbook.session import shuffle_partitions
from tillbook.sources.inputs import ParquetFolder
from tillbook.sources.tables import Table
from tillbook.staging.shop import Shop


@pytest.fixture
def one_sale(spark, tmp_path) -> ParquetFolder:
    data_dir = write_tables(
        tmp_path / "shop",
        raw_customers=[("c1", None, "2026-01-01", None)],
        raw_products=[("p1", None, None, None)],
        **paid_orders(("o1", "c1", "2026-01-05", "10")),
    )
    return ParquetFolder(spark, data_dir)


def test_trusted_layer_is_complete_partitioned_and_clustered(
    spark, dirty_shop, warehouse
):
    plans.build_trusted_layer(spark, dirty_shop, warehouse.path)
    for mart, query in [(DAILY, marts.daily_revenue), (FACTS, marts.fact_orders)]:
        stored_df, expected_df = warehouse.table(mart.name).read(), query(
            spark, dirty_shop
        )
        assert stored_df.dtypes == expected_df.dtypes
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(expected_df)
        assert all("/order_date=" in path for path in stored_df.inputFiles())
    for path in warehouse.table(FACTS.name).read().inputFiles():
        countries = (
            pq.ParquetFile(unquote(urlparse(path).path)).read()["country"].to_pylist()
        )
        assert countries == sorted(countries, key=lambda code: (code is not None, code))


def test_only_large_partitions_are_split_across_files(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(trusted_layer, "ROWS_PER_FILE", 10)
    orders = [
        (f"o{n}", "c", "2026-01-01" if n < 10 else "2026-01-02", "1")
        for n in range(300)
    ]
    data_dir = write_tables(tmp_path / "shop", **paid_orders(*orders))
    plans.build_trusted_layer(spark, data_dir, warehouse.path)
    file_counts = Counter(
        path.split("/")[-2] for path in warehouse.table(FACTS.name).read().inputFiles()
    )
    assert file_counts == {
        "order_date=2026-01-01": 1,
        "order_date=2026-01-02": shuffle_partitions(spark),
    }


def test_publishing_mart_overwrites_it_and_honors_as_of_date(
    spark, one_sale, warehouse
):
    for day in (6, 31):
        marts.customer_summary(spark, one_sale.path, warehouse.path, date(2026, 1, day))
    sql = "SELECT days_since_last_order, days_as_customer FROM trusted_customer_orders_summary"
    assert collect_sorted_rows(spark.sql(sql)) == [(26, 30)]


def test_catalog_exposes_latest_version_and_description(spark, warehouse):
    table = warehouse.table("days")
    for num_days in (2, 0, 3):
        df = spark.range(num_days).selectExpr(
            "date_add('2026-01-01', int(id)) AS day", "id"
        )
        table.replace(df, "day", description="The shop's days.")
        if num_days == 2:
            warehouse.share(["days"], "dashboards")
        assert collect_sorted_rows(
            spark.table("dashboards.days")
        ) == collect_sorted_rows(df)
    table.replace_partitions(df.limit(0), "day", [date(2026, 1, 2)])
    assert collect_sorted_rows(spark.table("dashboards.days")) == collect_sorted_rows(
        df.filter("id != 1")
    )
    assert spark.catalog.getTable("dashboards.days").description == "The shop's days."


def test_unused_folders_exclude_those_referenced_by_catalog(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1), description="Numbers.")
    # Simulate a run that publishes a version but stops before updating the catalog.
    Table(spark, table.folder.path).replace(spark.range(2), description="Numbers.")
    assert len(table.unused_folders()) == 1
    assert warehouse.database.read("numbers").count() == 2


def test_reports_and_findings_are_stored(spark, dirty_shop, warehouse):
    plans.business_report(spark, dirty_shop, warehouse.path)
    assert len(warehouse.table_names()) == 5
    summary_df = plans.quality_summary(spark, dirty_shop, warehouse.path)
    assert collect_sorted_rows(
        warehouse.table("report_data_quality").read()
    ) == collect_sorted_rows(summary_df)
    for row in summary_df.collect():
        assert warehouse.table(f"dq_{row.detector}").read().count() == row.findings > 0


def test_deduplicated_and_removed_captures_reconcile_to_raw_payments(
    spark, dirty_shop, warehouse
):
    corrected_df = quality.remove_duplicate_captures(spark, dirty_shop, warehouse.path)
    deduped_df = corrected_df.drop("removed_count")
    audit_df = warehouse.table("removed_duplicate_captures").read()
    removed_df = audit_df.selectExpr(
        "*", "explode(sequence(1, removed_copies))"
    ).select(deduped_df.columns)

    assert not removed_df.isEmpty()
    assert collect_sorted_rows(deduped_df.union(removed_df)) == collect_sorted_rows(
        Shop.in_folder(spark, dirty_shop).payments
    )
    assert (
        payments.deduplicate_captures(deduped_df).filter("removed_count > 0").isEmpty()
    )


def test_marking_refunded_payments_is_idempotent(spark, dirty_shop):
    marked_df = quality.mark_refunded_payments(spark, dirty_shop)
    assert not marked_df.filter("was_updated").isEmpty()
    ledger_df = Shop.in_folder(spark, dirty_shop).ledger
    assert (
        payments.mark_refunded(marked_df.drop("was_updated"), ledger_df)
        .filter("was_updated")
        .isEmpty()
    )
