"""Test that incremental jobs match a full rebuild regardless of batching or interruptions."""

from datetime import date
from urllib.parse import unquote

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.measure import measured, rows_scanned
from tests.shops import add_rows, generate_dirty_tables, paid_orders, write_tables
from tillbook.incremental import queries
from tillbook.plans.raw_load import load_export
from tillbook.registry import get_query_sql
from tillbook.sources.tables import Version


def split_by_load_date(tables: dict) -> tuple[dict, list[dict]]:
    """Return the raw tables and the remaining tables' rows split into one batch per date."""
    raw_tables = {
        name: rows for name, rows in tables.items() if name.startswith("raw_")
    }
    dated_tables = {
        name: rows for name, rows in tables.items() if name not in raw_tables
    }
    load_dates = sorted({row[-1] for rows in dated_tables.values() for row in rows})
    return raw_tables, [
        {
            name: [row for row in rows if row[-1] == load_date]
            for name, rows in dated_tables.items()
        }
        for load_date in load_dates
    ]


@pytest.mark.parametrize(
    ("query", "table", "version"),
    [
        (queries.merge_order_updates, "current_orders", 3),
        (queries.current_daily_revenue, "current_daily_revenue", 3),
        (queries.current_customer_summary, "current_order_ledger", 3),
        (queries.current_fact_orders, "current_fact_orders", 2),
        (queries.finding_episodes, "dq_finding_episodes", 3),
    ],
)
def test_interrupted_job_resumes(
    spark, dirty_shop, warehouse, stop_at, query, table, version
):
    stop_at(table, version)
    with pytest.raises(InterruptedError):
        query(spark, dirty_shop, warehouse.path)
    query(spark, dirty_shop, warehouse.path)
    assert_matches_sql(
        query(spark, dirty_shop, warehouse.path), dirty_shop, get_query_sql(query)
    )
    assert warehouse.table(table).current().number == 4


def test_mart_catches_up_after_another_mart_updates_shared_ledger(
    spark, tmp_path, warehouse
):
    raw_tables, (first_batch, *later_batches) = split_by_load_date(
        generate_dirty_tables(seed=2) | {"product_snapshots": []}
    )
    shop = write_tables(tmp_path / "shop", **raw_tables, **first_batch)
    marts = [
        queries.current_customer_summary,
        queries.current_fact_orders,
        queries.current_daily_revenue,
    ]
    for query in marts:
        query(spark, shop, warehouse.path)
    for batch in later_batches:
        add_rows(shop, **batch)
    for query in marts:
        assert_matches_sql(
            query(spark, shop, warehouse.path), shop, get_query_sql(query)
        )


def test_load_rewrites_only_affected_partitions_and_customers(
    spark, tmp_path, warehouse
):
    tables = paid_orders(
        ("jan", "ann", "2026-01-05", "10"),
        ("feb", "bob", "2026-02-05", "20"),
        ("mar", "ann", "2026-03-05", "30"),
        ("apr", "ann", "2026-04-05", "40"),
    )
    customers = [(customer_id, None, None, None) for customer_id in ("ann", "bob")]
    shop = write_tables(tmp_path / "shop", raw_customers=customers, **tables)
    files_before = set(
        queries.current_fact_orders(spark, shop, warehouse.path).inputFiles()
    )
    files_before |= set(
        queries.current_customer_summary(spark, shop, warehouse.path).inputFiles()
    )

    late_cancellation = ("jan", "ann", "2026-01-05", "canceled", None, "2026-05-08")
    replayed_order = ("feb", "bob", "2026-02-05", "delivered", None, "2026-05-08")
    add_rows(shop, incr_orders=[late_cancellation, replayed_order])

    facts_df = queries.current_fact_orders(spark, shop, warehouse.path)
    new_customer_flags = dict(facts_df.select("order_id", "is_new_customer").collect())
    assert new_customer_flags == {"feb": True, "mar": True, "apr": False}
    unchanged_partitions = {
        path.split("/")[-2] for path in files_before & set(facts_df.inputFiles())
    }
    assert unchanged_partitions == {"order_month=2026-02", "order_month=2026-04"}

    summary_df = queries.current_customer_summary(spark, shop, warehouse.path)
    upserted_files = set(summary_df.inputFiles()) - files_before
    assert collect_sorted_rows(
        spark.read.parquet(*map(unquote, upserted_files)).select("customer_id")
    ) == [("ann",)]


def test_new_customer_flags_update_on_each_load_without_rescanning(
    spark, tmp_path, warehouse
):
    bulk_order_count = 20_000
    tables = paid_orders(
        ("jan", "ann", "2026-01-05", "10"),
        ("feb", "ann", "2026-02-05", "20"),
        ("twin", "ann", "2026-02-05", "20"),
        ("mar", "ann", "2026-03-05", "30"),
        ("stray", None, "2026-03-06", "40"),
        *((f"o{n}", "guest", "2025-01-05", "1") for n in range(bulk_order_count)),
    )
    load_dates = ["2026-05-08", "2026-05-09", "2026-05-22"]
    tables["incr_orders"] = 2 * [
        ("jan", "ann", "2026-01-05", None, None, load_dates[0]),
        ("mar", "ann", "2026-01-20", "delivered", None, load_dates[1]),
        ("stray", None, "2026-03-01", "delivered", None, load_dates[1]),
        ("jan", "ann", "2026-01-05", "delivered", None, load_dates[2]),
    ]
    for load_date in load_dates:
        batch = paid_orders(
            *((f"{load_date}-{n}", "guest", load_date, "1") for n in range(100))
        )
        for name, rows in batch.items():
            tables.setdefault(name.replace("raw", "incr"), []).extend(
                (*row, load_date) for row in rows
            )
    shop = write_tables(tmp_path / "shop", **tables)
    with measured(spark) as stages:
        queries.current_fact_orders(spark, shop, warehouse.path)

    table = warehouse.table("current_fact_orders")
    first_orders_by_version = []
    for name in sorted(table.folder.names("versions")):
        facts_df = table.scan(Version(**table.folder.read_json(f"versions/{name}")))
        first_orders = facts_df.filter(
            "is_new_customer and order_month > '2025-01'"
        ).collect()
        first_orders_by_version.append(sorted(row.order_id for row in first_orders))
    assert first_orders_by_version == [["jan"], ["feb", "twin"], ["mar"], ["jan"]]
    assert table.read().count() == bulk_order_count + 305
    # Regardless of the number of loads, orders are scanned once, items and payments three times,
    # and the ledger five times.
    assert rows_scanned(stages) < 13 * bulk_order_count


def test_summary_includes_new_customers_without_incremental_load(
    spark, tmp_path, warehouse
):
    shop = write_tables(
        tmp_path / "shop", **paid_orders(("o1", "ann", "2026-01-05", "10"))
    )
    assert queries.current_customer_summary(spark, shop, warehouse.path).isEmpty()
    add_rows(
        shop,
        raw_customers=[
            (customer_id, None, None, None) for customer_id in ("ann", "bob")
        ],
    )
    summary_df = queries.current_customer_summary(spark, shop, warehouse.path)
    assert collect_sorted_rows(summary_df.select("customer_id", "net_revenue")) == [
        ("ann", 10),
        ("bob", 0),
    ]


def test_reassigning_item_recomputes_old_and_new_orders(spark, tmp_path, warehouse):
    tables = paid_orders(
        ("o1", "ann", "2026-01-05", "10"), ("o2", "bob", "2026-01-06", "20")
    )
    tables["raw_order_items"].append(("moving", "o1", "p1", 1, "5"))
    reassigned_item = ("moving", "o2", "p1", 1, "5", "2026-05-08")
    shop = write_tables(tmp_path / "shop", incr_order_items=[reassigned_item], **tables)
    revenue_df = queries.current_daily_revenue(spark, shop, warehouse.path)
    assert collect_sorted_rows(
        revenue_df.selectExpr("day(order_date)", "gross_revenue")
    ) == [(5, 10), (6, 25)]


def test_merge_order_updates_handles_out_of_order_loads(spark, tmp_path, warehouse):
    raw_tables, batches = split_by_load_date(
        generate_dirty_tables(seed=3) | {"product_snapshots": []}
    )
    shop = write_tables(tmp_path / "shop", **raw_tables)
    for batch in reversed(batches):
        add_rows(shop, **batch)
        merged_df = queries.merge_order_updates(spark, shop, warehouse.path)
    assert_matches_sql(merged_df, shop, get_query_sql(queries.merge_order_updates))


def test_product_history_applies_snapshots_incrementally(spark, tmp_path, warehouse):
    _, snapshots = split_by_load_date(
        {"product_snapshots": generate_dirty_tables(4)["product_snapshots"]}
    )
    shop = write_tables(tmp_path / "shop")
    for snapshot in [*snapshots, snapshots[-1]]:
        add_rows(shop, **snapshot)
        history_df = queries.product_history(spark, shop, warehouse.path)
        assert_matches_sql(history_df, shop, get_query_sql(queries.product_history))
    assert warehouse.table("product_history").current().number == 1 + len(snapshots)
