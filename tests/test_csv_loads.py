"""Test the strict loader, quarantine and full refresh. The malformed lines are synthetic."""

from datetime import date

import pytest

from tests.compare import collect_sorted_rows
from tests.shops import write_export
from tests.worked_example import FILES
from tillbook.incremental.change_feed import apply_exports
from tillbook.marts.definitions import MARTS
from tillbook.plans.quarantine import accepted_table, load_with_quarantine
from tillbook.plans.raw_load import (
    LoadResult,
    load_export,
    load_landing,
    union_raw_tables,
    all_succeeded,
)
from tillbook.plans.refresh import full_refresh, refresh_summary
from tillbook.sources.exports import Export, find_exports
from tillbook.sources.schemas import CUSTOMERS, ORDERS, RAW_TABLES

AS_OF = date(2026, 5, 1)
BAD_ORDERS = {
    "orders 2.csv": "header\nO1,C001,2026-02-30,delivered,\n",
    "orders 10.csv": 'header\n\nO2,C001,2026-02-01,,\nO3,,2026-02-01,,\n"O4\n',
}
ONE_CUSTOMER = {"customers 1.csv": "header\nC1,,,\n"}


def versions(warehouse, tables) -> list[int]:
    return [warehouse.table(table.name).current().number for table in tables]


def test_export_load_stops_at_first_failed_table(warehouse, tmp_path):
    write_export(tmp_path, "2026-03-01", FILES)
    write_export(tmp_path, "2026-04-01", FILES | ONE_CUSTOMER | BAD_ORDERS)
    results = load_landing(str(tmp_path), warehouse)

    assert all_succeeded(results[date(2026, 3, 1)])
    assert results[date(2026, 4, 1)][:4] == [
        LoadResult("raw_customers", "loaded", 1, 1),
        LoadResult("raw_products", "loaded", 1, 8),
        LoadResult("raw_orders", "failed", 3, 0, 3, "orders 10.csv", 4),
        LoadResult("raw_order_items", "skipped", 1),
    ]
    row_counts = collect_sorted_rows(
        union_raw_tables(warehouse).groupBy("table_name", "export_date").count()
    )
    assert [(name, day.month, count) for name, day, count in row_counts] == [
        ("raw_customers", 4, 1),
        ("raw_order_items", 3, 20),
        ("raw_orders", 3, 14),
        ("raw_payments", 3, 17),
        ("raw_products", 4, 8),
        ("raw_refunds", 3, 4),
    ]
    versions_before = versions(warehouse, RAW_TABLES)
    assert load_landing(str(tmp_path), warehouse) == results
    assert versions(warehouse, RAW_TABLES) == versions_before


def test_load_fails_on_missing_file_but_accepts_empty_file(spark, warehouse, tmp_path):
    files = {"customers 1.csv": "", "products 1.csv": "header only\n"}
    export = Export.open(spark, write_export(tmp_path, "any name", files), AS_OF)
    assert load_export(export, warehouse)[:3] == [
        LoadResult("raw_customers", "loaded", 1, 0),
        LoadResult("raw_products", "loaded", 1, 0),
        LoadResult("raw_orders", "failed", 0, 0, 0),
    ]
    assert union_raw_tables(warehouse).isEmpty()
    assert warehouse.table(ORDERS.name).notes() == {"description": ORDERS.description}


def test_interrupted_load_resumes_after_completed_steps(warehouse, tmp_path, stop_at):
    write_export(tmp_path, "2026-05-01", FILES)
    stop_at("raw_order_items", version=2)
    with pytest.raises(InterruptedError):
        load_landing(str(tmp_path), warehouse)
    assert versions(warehouse, RAW_TABLES) == [2, 2, 2, 1, 1, 1]

    results = load_landing(str(tmp_path), warehouse)[AS_OF]
    assert [result.rows_loaded for result in results] == [12, 8, 14, 20, 17, 4]
    assert versions(warehouse, RAW_TABLES) == [2] * 6


def test_repaired_export_is_retried_without_overwriting_newer_data(warehouse, tmp_path):
    write_export(tmp_path, "2026-04-01", {"customers 1.csv": "header\nbroken\n"})
    write_export(tmp_path, "2026-05-01", ONE_CUSTOMER)
    assert (
        load_landing(str(tmp_path), warehouse)[date(2026, 4, 1)][0].status == "failed"
    )

    write_export(tmp_path, "2026-04-01", {"customers 1.csv": "header\nrepaired,,,\n"})
    assert (
        load_landing(str(tmp_path), warehouse)[date(2026, 4, 1)][0].status == "loaded"
    )
    assert collect_sorted_rows(warehouse.read(CUSTOMERS)) == [("C1", None, None, None)]


def test_each_line_is_either_accepted_or_quarantined(spark, warehouse, tmp_path):
    for export_date in ("2026-04-01", "2026-05-01"):
        write_export(tmp_path, export_date, BAD_ORDERS)
    quarantine_df = load_with_quarantine(find_exports(spark, str(tmp_path)), warehouse)
    april_rejects = [
        (
            "orders 10.csv",
            4,
            "raw_orders",
            "O3,,2026-02-01,,",
            "required",
            "customer_id",
        ),
        ("orders 10.csv", 5, "raw_orders", '"O4', "quoting", None),
        (
            "orders 2.csv",
            2,
            "raw_orders",
            "O1,C001,2026-02-30,delivered,",
            "type",
            "order_date",
        ),
    ]
    assert collect_sorted_rows(quarantine_df.drop("export_date")) == sorted(
        april_rejects * 2
    )

    repaired_files = dict.fromkeys(BAD_ORDERS, "header\nO9,C001,2026-02-01,,\n")
    may_export = Export.open(
        spark, write_export(tmp_path, "2026-05-01", repaired_files)
    )
    assert (
        collect_sorted_rows(
            load_with_quarantine([may_export], warehouse).drop("export_date")
        )
        == april_rejects
    )
    accepted_df = warehouse.table(accepted_table(ORDERS)).read()
    assert collect_sorted_rows(
        accepted_df.selectExpr("month(export_date)", "order_id")
    ) == [
        (4, "O2"),
        (5, "O9"),
        (5, "O9"),
    ]


def test_refresh_publishes_nothing_without_valid_export(warehouse, tmp_path):
    write_export(tmp_path, "2026-04-01", ONE_CUSTOMER)
    write_export(tmp_path, "2026-05-01", FILES | BAD_ORDERS)
    assert full_refresh(str(tmp_path), warehouse, AS_OF) is None
    assert warehouse.table_names() == []
    assert refresh_summary(warehouse, None).isEmpty()


def test_refresh_resumes_from_first_incomplete_layer(warehouse, tmp_path, stop_at):
    write_export(tmp_path, "2026-04-01", FILES)
    write_export(tmp_path, "2026-05-01", FILES | BAD_ORDERS)
    stop_at("trusted_fact_orders", version=1)
    with pytest.raises(InterruptedError):
        full_refresh(str(tmp_path), warehouse, AS_OF)

    export = full_refresh(str(tmp_path), warehouse, AS_OF)
    assert export.export_date == date(2026, 4, 1)
    assert versions(warehouse, RAW_TABLES) == [1] * 6
    assert (
        sum(row.net_revenue for row in refresh_summary(warehouse, export).collect())
        == 4125
    )

    mart_versions = versions(warehouse, MARTS)
    full_refresh(str(tmp_path), warehouse, AS_OF)
    assert all(mart_versions) and versions(warehouse, MARTS) == mart_versions


def test_multipart_file_has_one_header_and_continuous_line_numbers(
    spark, warehouse, tmp_path
):
    parts = {"part-9.csv": "header\nC1,,,\n", "part-10.csv": "C2,,,\nbroken\n"}
    write_export(tmp_path / "2026-05-01", "customers 1.csv", parts)
    quarantine_df = load_with_quarantine(find_exports(spark, str(tmp_path)), warehouse)
    assert collect_sorted_rows(quarantine_df.select("file_name", "line_no")) == [
        ("customers 1.csv", 4)
    ]
    assert warehouse.table(accepted_table(CUSTOMERS)).read().count() == 2


def test_interrupted_change_feed_resumes_and_skips_deletes_for_malformed_exports(
    spark, warehouse, tmp_path, stop_at
):
    for month, lines in enumerate(
        ["a,,,\nb,,,\nc,,,", 'a,,,BR\n"b",,,\nbroken', "b,,,\nb,,,"], 1
    ):
        write_export(
            tmp_path, f"2026-0{month}-01", {"customers 1.csv": f"header\n{lines}\n"}
        )
    exports = find_exports(spark, str(tmp_path))
    stop_at("raw_customers", version=3)
    with pytest.raises(InterruptedError):
        apply_exports(exports, warehouse)

    changes = collect_sorted_rows(apply_exports(exports, warehouse).drop("table_name"))
    assert [(day.month, *change) for day, *change in changes] == [
        *((1, key, "inserted", 0, 1, []) for key in "abc"),
        (2, "a", "updated", 1, 1, ["country"]),
        (3, "a", "deleted", 1, 0, []),
        (3, "b", "updated", 1, 2, []),
        (3, "c", "deleted", 1, 0, []),
    ]
    assert (
        collect_sorted_rows(warehouse.database.read(CUSTOMERS.name))
        == [("b", None, None, None)] * 2
    )
