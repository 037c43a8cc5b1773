"""Test that task count, not task size, scales with input and that jobs avoid redundant scans."""

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.measure import measured, rows_scanned
from tests.shops import add_rows, paid_orders, write_tables
from tillbook import session
from tillbook.registry import all_queries, get_query_sql

ORDER_COUNT = 12_000
QUERIES = all_queries()


@pytest.fixture
def shop(tmp_path) -> str:
    """Write a synthetic dataset of single-item orders, four per customer."""
    days = [f"2025-{month:02}-05" for month in range(1, 12)]
    orders = (
        (f"o{n}", f"c{n // 4}", days[n % len(days)], "1") for n in range(ORDER_COUNT)
    )
    items = [(f"i-o{n}", f"o{n}", f"p{n % 50}", 1, "1") for n in range(ORDER_COUNT)]
    products = [(f"p{n}", None, f"shelf {n % 3}", "1") for n in range(50)]
    tables = paid_orders(*orders) | {"raw_order_items": items, "raw_products": products}
    return write_tables(tmp_path / "shop", **tables)


def rows_scanned_per_order(spark, shop: str, query_name: str) -> float:
    """Run a query, assert that it matches its reference SQL, and return rows scanned per order."""
    with measured(spark) as stages:
        result_df = QUERIES[query_name](spark, shop)
    assert_matches_sql(result_df, shop, get_query_sql(QUERIES[query_name]))
    return rows_scanned(stages) / ORDER_COUNT


def test_small_tasks_scales_partitions_with_input_and_restores_config(
    spark, shop, monkeypatch
):
    monkeypatch.setattr(session, "TASK_BYTES", 1000)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    original_conf = isolated_spark.conf.getAll
    items_df = isolated_spark.read.parquet(f"{shop}/raw_order_items.parquet")
    with pytest.raises(InterruptedError), session.small_tasks(items_df):
        assert (
            int(
                isolated_spark.conf.get(
                    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
                )
            )
            > 100
        )
        raise InterruptedError
    assert isolated_spark.conf.getAll == original_conf


@pytest.fixture
def largest_task(spark, shop, monkeypatch):
    """Provide a query runner with size thresholds lowered to simulate a large dataset.

    The runner returns the result row count and the maximum shuffle rows read by any task.
    """
    monkeypatch.setattr(session, "TASK_BYTES", 30_000, raising=False)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", False
    )
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")

    def run_query(query_name: str) -> tuple[int, int]:
        with measured(isolated_spark) as stages:
            rows = collect_sorted_rows(QUERIES[query_name](isolated_spark, shop))
        return len(rows), max(shuffled for tasks in stages for _, shuffled in tasks)

    return run_query


def test_recommend_products_has_bounded_task_size(largest_task):
    row_count, max_shuffle_rows = largest_task("recommend_products")
    assert row_count == ORDER_COUNT // 4 * 10 and max_shuffle_rows < 0.75 * ORDER_COUNT


def test_profile_raw_tables_has_bounded_task_size(largest_task):
    row_count, max_shuffle_rows = largest_task("profile_raw_tables")
    assert row_count == 29 and max_shuffle_rows < 0.75 * ORDER_COUNT


def test_product_mix_per_order_has_bounded_task_size(largest_task):
    row_count, max_shuffle_rows = largest_task("product_mix_per_order")
    assert row_count == ORDER_COUNT and max_shuffle_rows < 0.75 * ORDER_COUNT


def test_churn_scores_has_bounded_task_size(largest_task):
    row_count, max_shuffle_rows = largest_task("churn_scores")
    assert row_count == ORDER_COUNT // 4 and max_shuffle_rows < 0.75 * ORDER_COUNT


def test_customer_value_forecast_has_bounded_task_size(largest_task):
    row_count, max_shuffle_rows = largest_task("customer_value_forecast")
    assert row_count == ORDER_COUNT // 4 and max_shuffle_rows < 0.75 * ORDER_COUNT


def test_incremental_loads_check_only_affected_records(spark, shop):
    first_load = "2026-05-08"
    second_load = "2026-05-15"
    third_load = "2026-05-22"
    add_rows(
        shop,
        # An item ID that collides with an order ID, and a refund ID shared by two orders.
        raw_order_items=[("o1", "o9", "p1", 1, "2")],
        raw_refunds=[("r1", order_id, None, "1", None) for order_id in ("o3", "gone")],
        raw_orders=[("gone", "c1", "2025-01-05", "canceled", None)],
        raw_payments=[("twin", "o1", None, "card", "captured", "1")],
        incr_payments=[
            ("twin", order_id, None, "card", "captured", "1", load_date)
            for order_id, load_date in [("o2", first_load), ("o1", third_load)]
        ],
        incr_orders=[
            ("o3", "c0", "2025-01-05", status, None, load_date)
            for status, load_date in [
                ("canceled", first_load),
                ("delivered", second_load),
            ]
        ],
        incr_order_items=[("i-o5", "o5", "p5", 1, "3", second_load)],
    )
    assert rows_scanned_per_order(spark, shop, "finding_episodes") < 10


def test_trusted_layer_scans_items_and_payments_once(spark, tmp_path):
    tables = paid_orders(("o1", "c1", "2026-01-05", "1"))
    tables["raw_order_items"] *= ORDER_COUNT
    tables["raw_payments"] *= ORDER_COUNT
    assert (
        rows_scanned_per_order(
            spark, write_tables(tmp_path, **tables), "build_trusted_layer"
        )
        < 2.1
    )
