"""Tests that sketch estimates stay within their documented error bounds."""

import random

import pytest

from tests.compare import run_duckdb_query
from tests.shops import paid_orders, write_tables
from tillbook.analytics import queries


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory) -> str:
    """Write one month with too many customers, values and products for sketches to be exact."""
    rng = random.Random(7)
    orders = [
        (
            f"o{n}",
            f"c{rng.randrange(50_000)}",
            f"2026-01-0{1 + n % 3}",
            rng.randrange(10**6),
        )
        for n in range(40_000)
    ]
    tables = paid_orders(*orders)
    near_threshold = [
        f"near{count}" for count in range(150, 210, 5) for _ in range(count)
    ]
    products = near_threshold + [
        f"rare{n}" for n in range(len(orders) - len(near_threshold))
    ]
    rng.shuffle(products)
    tables["raw_order_items"] = [
        (*item[:2], product, *item[3:])
        for item, product in zip(tables["raw_order_items"], products, strict=True)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture(params=["sample_shop", "dirty_shop", "empty_shop", "crowded_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_customer_counts_are_within_five_percent(spark, shop):
    exact = run_duckdb_query(
        shop,
        """
        SELECT period, count(*) AS orders, count(DISTINCT customer_id) AS customers
        FROM sale, unnest([order_date::TEXT, order_month, order_month[:4], 'all']) AS p (period)
        GROUP BY ALL
        """,
    ).set_index("period")
    rows = queries.approx_distinct_customers(spark, shop).collect()
    assert sorted(row.period for row in rows) == sorted(exact.index)
    for level, period, order_count, customer_count in rows:
        assert level == {10: "day", 7: "month", 4: "year", 3: "total"}[len(period)]
        assert order_count == exact.orders[period]
        assert customer_count == pytest.approx(exact.customers[period], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, shop):
    groups = run_duckdb_query(
        shop,
        """
        SELECT country, list((gross * 100)::BIGINT ORDER BY gross) AS cents
        FROM sale LEFT JOIN registered_customer USING (customer_id) GROUP BY ALL
        """,
    )
    values = dict(zip(groups.country, groups.cents, strict=True))
    rows = queries.approx_order_value_quantiles(spark, shop).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 5 * len(values)
    for country, percentile, order_count, value in rows:
        assert order_count == len(values[country])
        ranks = [
            n for n, cents in enumerate(values[country], 1) if cents == int(value * 100)
        ]
        assert (
            min(abs(n - order_count * percentile / 100) for n in ranks)
            <= order_count / 100 + 1
        )


def test_top_products_include_all_heavy_hitters_within_error_bound(spark, shop):
    exact = run_duckdb_query(
        shop,
        """
        SELECT order_month, product_id, count(*) AS n,
            sum(count(*)) OVER (PARTITION BY order_month) AS total
        FROM sold_item GROUP BY order_month, product_id
        """,
    )
    estimates = {
        row[:2]: row for row in queries.approx_top_products(spark, shop).collect()
    }
    for month, product, product_lines, month_lines in exact.itertuples(index=False):
        if row := estimates.pop((month, product), None):
            assert product_lines >= 0.004 * month_lines == 0.004 * row.month_lines
            assert abs(row.approx_lines - product_lines) <= 0.001 * month_lines
        else:
            assert product_lines < 0.005 * month_lines
    assert not estimates
