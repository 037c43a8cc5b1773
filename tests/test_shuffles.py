"""Tests that the layer jobs minimize shuffled data without changing their results."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.compare import collect_sorted_rows
from tests.shops import generate_dirty_tables, inject_nulls, write_tables
from tillbook.marts.definitions import CUSTOMER_SUMMARY, FACTS, MARTS
from tillbook.marts.facts import ledger_with_dimensions
from tillbook.plans.queries import validate_layers
from tillbook.plans.trusted_layer import _repartition_for_write
from tillbook.plans.validation import reconcile
from tillbook.rules import REPORTING_DATE
from tillbook.session import sorted_aggregation
from tillbook.staging.shop import Shop


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Shop:
    """Return a synthetic shop with duplicates, null IDs and amounts, and auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = inject_nulls(generate_dirty_tables(seed=5))
    return Shop.in_folder(
        session, write_tables(tmp_path_factory.mktemp("gaps"), **tables)
    )


@pytest.fixture(scope="module")
def stored_shop(shop) -> Shop:
    return shop.with_stored_ledger(ledger_with_dimensions(shop))


def shuffled_columns(df: DataFrame) -> list[dict[str, str]]:
    """Return a mapping of column names to types for each shuffle in the physical plan."""

    def iter_shuffle_schemas(node) -> Iterator[dict[str, str]]:
        if node.nodeName() == "Exchange":
            yield {
                field.name(): field.dataType().typeName()
                for field in node.schema().fields()
            }
        for n in range(node.children().size()):
            yield from iter_shuffle_schemas(node.children().apply(n))

    return list(
        iter_shuffle_schemas(df._jdf.queryExecution().executedPlan().initialPlan())
    )


def test_category_lists_are_built_after_shuffle(shop):
    shuffles = shuffled_columns(
        ledger_with_dimensions(shop).select("order_id", "categories")
    )
    assert shuffles and not any("buf" in columns for columns in shuffles)


def test_sorted_aggregation_shares_sort_with_joins_and_restores_config(shop):
    def count_sort_operators() -> int:
        ledger_df = ledger_with_dimensions(shop).select("order_id", "categories")
        plan = ledger_df._jdf.queryExecution().executedPlan().toString()
        return plan.count("Sort [order_id") + plan.count("ObjectHashAggregate")

    with pytest.raises(InterruptedError), sorted_aggregation(shop.spark):
        assert count_sort_operators() == 2
        raise InterruptedError
    assert count_sort_operators() == 4


def test_fact_shuffles_exclude_derived_columns(stored_shop):
    facts_df = _repartition_for_write(
        FACTS, FACTS.build(stored_shop, REPORTING_DATE), stored_shop
    )
    shuffled = set().union(*shuffled_columns(facts_df))
    assert {"order_date", "gross_revenue"} <= shuffled
    assert shuffled.isdisjoint(
        {"order_month", "order_week", "day_of_week", "net_revenue"}
    )


def test_favorite_category_shuffle_excludes_date_columns(stored_shop):
    shuffles = shuffled_columns(CUSTOMER_SUMMARY.build(stored_shop, REPORTING_DATE))
    (category_shuffle,) = (columns for columns in shuffles if "category" in columns)
    assert "date" not in category_shuffle.values()


@pytest.mark.parametrize("mart", [CUSTOMER_SUMMARY, FACTS], ids=lambda mart: mart.name)
def test_stored_ledger_produces_same_marts_with_nulls_and_duplicates(
    shop, stored_shop, mart
):
    actual_df = _repartition_for_write(
        mart, mart.build(stored_shop, REPORTING_DATE), stored_shop
    )
    expected_df = mart.build(shop, REPORTING_DATE)
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []


def test_validation_aggregates_items_and_payments_only_for_ledger(shop):
    report_df = validate_layers(shop.spark, shop.source.path)
    assert not any("order_id" in columns for columns in shuffled_columns(report_df))
    expected_df = reconcile(
        shop, {mart: mart.build(shop, REPORTING_DATE) for mart in MARTS}
    )
    assert collect_sorted_rows(report_df) == collect_sorted_rows(expected_df)


def test_facts_are_complete_when_stored_ledger_lacks_product_mix(shop):
    actual_df = FACTS.build(shop.with_stored_ledger(), REPORTING_DATE)
    expected_df = FACTS.build(shop, REPORTING_DATE)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)
