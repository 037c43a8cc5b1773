"""Test reports on a synthetic five-order dataset against hand-computed rows and column types."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.shops import paid_orders, write_tables
from tillbook.registry import all_queries

MONEY, TOTAL = "decimal(18,2)", "decimal(38,2)"


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory) -> str:
    tables = paid_orders(
        ("o1", "ann", "2026-01-05", "100"),
        ("o2", "bob", "2026-01-20", "60"),
        ("o3", "ann", "2026-03-01", "40"),
        ("o4", "guest", "2026-03-09", "10"),
    )
    tables["raw_orders"].append(("o5", "bob", "2026-02-02", "canceled", "2026-02-01"))
    tables["raw_payments"].append(("y5", "o5", None, None, "captured", "7"))
    return write_tables(
        tmp_path_factory.mktemp("small"),
        raw_customers=[("ann", None, None, "BR"), ("bob", None, "1970-01-01", "BR")],
        raw_products=[("p1", None, "Toys", "0")],
        raw_refunds=[
            ("r1", "o1", "2026-03-02", "20", None),
            ("r2", "o1", "2025-12-31", "10", None),
            ("r3", "o9", None, "3", None),
        ],
        product_snapshots=[
            ("p1", None, None, "100", "2026-01-01"),
            ("p1", None, None, "40", "2026-03-01"),
        ],
        incr_orders=[("o2", "bob", "2026-02-20", "delivered", None, "2026-05-08")],
        incr_refunds=[("r4", "o2", None, "5", None, "2026-05-15")],
        **tables,
    )


def format_rows(rows) -> list[str]:
    return [" ".join(map(str, row)) for row in rows]


def types(df) -> str:
    return " ".join(data_type for _, data_type in df.dtypes)


def test_cube_distinguishes_null_country_from_subtotal(spark, small_shop):
    cube_df = all_queries()["fact_orders_cube"](spark, small_shop)
    assert types(cube_df) == f"int string string string bigint bigint {TOTAL} {TOTAL}"
    assert format_rows(
        collect_sorted_rows(cube_df.filter("grouping_code % 2 = 1"))
    ) == [
        "1 2026-01 BR None 2 2 160.00 130.00",
        "1 2026-03 BR None 1 1 40.00 40.00",
        "1 2026-03 None None 1 1 10.00 10.00",
        "3 2026-01 None None 2 2 160.00 130.00",
        "3 2026-03 None None 2 2 50.00 50.00",
        "5 None BR None 3 2 200.00 170.00",
        "5 None None None 1 1 10.00 10.00",
        "7 None None None 4 3 210.00 180.00",
    ]


def test_flags_revenue_anomalies_against_trailing_28_day_window(spark, tmp_path):
    days = [date(2026, 1, 1) + timedelta(n) for n in range(30)]
    orders = [
        (f"o{day}", "c", day, price) for day, price in zip(days, [9, 11] * 14 + [0, 30])
    ]
    shop = write_tables(tmp_path, **paid_orders(*orders[:28], orders[29]))
    anomalies_df = all_queries()["daily_revenue_anomalies"](spark, shop)
    assert types(anomalies_df) == f"date {TOTAL} double double double string"
    *baseline_rows, drop_row, spike_row = anomalies_df.orderBy("order_date").collect()
    assert {(row.z_score, row.anomaly) for row in baseline_rows} == {(None, "none")}
    stddev = (28 / 27) ** 0.5
    assert drop_row[2:5] == pytest.approx((10, stddev, -10 / stddev))
    assert (drop_row.net_revenue, drop_row.anomaly, spike_row.anomaly) == (
        0,
        "drop",
        "spike",
    )


@pytest.mark.parametrize(
    "name", ["daily_revenue", "monthly_revenue", "net_revenue_by_month"]
)
def test_periods_are_sorted_ascending(spark, dirty_shop, name):
    periods = [row[0] for row in all_queries()[name](spark, dirty_shop).collect()]
    assert len(periods) > 3 and periods == sorted(periods)


def test_order_value_quantiles_preserve_decimal_precision(spark, tmp_path):
    gross = "1234567890123456.78"
    shop = write_tables(tmp_path, **paid_orders(("o1", "c", "2026-01-05", gross)))
    quantiles_df = all_queries()["approx_order_value_quantiles"](spark, shop)
    assert types(quantiles_df) == f"string int bigint {TOTAL}"
    assert [row.order_value for row in quantiles_df.collect()] == [Decimal(gross)] * 5
