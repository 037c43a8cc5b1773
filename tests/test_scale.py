"""Tests for the query plan properties that let jobs scale to large, skewed datasets."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.compare import collect_sorted_rows
from tests.measure import assert_no_shuffle_skew, measured, rows_scanned
from tests.shops import add_rows, paid_orders, write_tables
from tillbook.analytics.baskets import build_sale_baskets
from tillbook.incremental.queries import current_daily_revenue
from tillbook.marts.definitions import CUSTOMER_SUMMARY, FACTS, MARTS, MONTHLY
from tillbook.marts.facts import product_mix_per_order
from tillbook.operators.joins import lookup_join, salted_lookup_join
from tillbook.rules import REPORTING_DATE
from tillbook.sources.schemas import RAW_TABLES
from tillbook.staging import queries as staging
from tillbook.staging.shop import Shop
from tillbook.staging.views import staging_views
from tillbook.streaming.queries import canceled_with_capture_alerts, live_daily_revenue


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that plans queries as if every table were large."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_ledger_shuffles_each_table_once_after_partial_aggregation(
    large, sample_shop, plan
):
    lines = plan(staging.order_ledger(large, sample_shop)).splitlines()
    shuffle_inputs = [
        lines[n + 1] for n, line in enumerate(lines) if "Exchange" in line
    ]
    assert len(shuffle_inputs) == 4
    assert all("partial_" in line for line in shuffle_inputs)


def test_valid_orders_prunes_tables_and_columns_and_pushes_down_filters(
    large, sample_shop, plan
):
    plan_text = plan(staging.valid_orders(large, sample_shop))
    assert plan_text.count("FileScan") == 2
    assert "EqualTo(payment_status,captured)" in plan_text
    assert (
        "ReadSchema: struct<order_id:string,payment_status:string,amount:decimal(18,2)>"
        in plan_text
    )


def test_fact_mart_scans_items_once_without_forcing_broadcast(large, sample_shop, plan):
    plan_text = plan(FACTS.build(Shop.in_folder(large, sample_shop), REPORTING_DATE))
    assert plan_text.count("quantity:bigint") == 1
    assert "Broadcast" not in plan_text and "SinglePartition" not in plan_text


def test_views_and_marts_avoid_cross_joins_broadcasts_and_python_udfs(
    large, sample_shop, plan
):
    shop = Shop.in_folder(large, sample_shop)
    dfs = staging_views(shop) | {
        mart.name: mart.build(shop, REPORTING_DATE) for mart in MARTS
    }
    for name, df in dfs.items():
        assert not re.search("Cartesian|Broadcast|Python", plan(df)), name


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    large, plan, how
):
    skewed_df = large.range(0, 90_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS customer_id", "xxhash64(id) AS value"
    )
    lookup_df = skewed_df.groupBy("customer_id").agg(F.min("value").alias("smallest"))

    def uses_skew_join(joined_df: DataFrame) -> bool:
        result_df = joined_df.groupBy("customer_id").agg(
            count("*").alias("n"), F.max(F.hash("*"))
        )
        assert sum(row.n for row in result_df.collect()) == 90_000
        return "skew=true" in plan(result_df)

    assert uses_skew_join(lookup_join(skewed_df, lookup_df, "customer_id", how=how))
    assert not uses_skew_join(skewed_df.join(lookup_df, "customer_id", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_without_aqe(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(0, 90_000, 1, 2).selectExpr(
        "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN 'unknown' ELSE string(id) END AS order_id"
    )
    orders_df = session.range(0, 90_000, 2).selectExpr(
        "string(id) AS order_id", "id AS value"
    )
    joined_df = salted_lookup_join(skewed_df, orders_df, "order_id", how=how)

    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(orders_df, "order_id", how)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


@pytest.mark.parametrize(
    "mart", [MONTHLY, CUSTOMER_SUMMARY], ids=lambda mart: mart.name
)
def test_mart_scans_each_raw_row_at_most_once(large, sample_shop, mart):
    shop = Shop.in_folder(large, sample_shop)
    with measured(large) as stages:
        mart.build(shop, REPORTING_DATE).collect()
    assert (
        0
        < rows_scanned(stages)
        <= sum(shop.source.read(spec).count() for spec in RAW_TABLES)
    )


def test_large_order_does_not_cause_shuffle_skew(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    tables = paid_orders(*((f"o{n}", "c", "2026-01-05", "1") for n in range(40_000)))
    tables["raw_order_items"] = [
        (n, f"o{n if n < 40_000 else 0}", f"p{n}", 1, "1") for n in range(60_000)
    ]
    tables["raw_payments"] += tables["raw_payments"][:1] * 20_000
    shop = Shop.in_folder(session, write_tables(tmp_path, **tables))
    with measured(session) as stages:
        product_mix_per_order(shop.items, shop.products).collect()
        assert build_sale_baskets(shop.items, shop.valid_orders).count == 40_000
        canceled_with_capture_alerts(session, shop.source.path)
    assert_no_shuffle_skew(stages)


@pytest.mark.parametrize(
    ("query", "prefix", "most_rows"),
    [
        (current_daily_revenue, "incr", 3.2 * 30_000),
        (live_daily_revenue, "raw", 0.2 * 30_000),
    ],
)
def test_incremental_update_for_one_order_stays_within_scan_limit(
    spark, tmp_path, warehouse, query, prefix, most_rows
):
    orders = (
        (f"o{n}", f"c{n}", f"2026-01-{n % 28 + 1:02}", "1") for n in range(30_000)
    )
    data_dir = write_tables(tmp_path / "shop", **paid_orders(*orders))
    query(spark, data_dir, warehouse.path)

    load_date = ["2026-05-08"] * (prefix == "incr")
    for name, (row,) in paid_orders(("o123x", "c1", "2026-01-09", "1")).items():
        add_rows(data_dir, **{name.replace("raw", prefix): [(*row, *load_date)]})
    with measured(spark) as stages:
        daily_revenue_df = query(spark, data_dir, warehouse.path)
    assert sum(row.total_orders for row in daily_revenue_df.collect()) == 30_001
    assert 0 < rows_scanned(stages) <= most_rows
