"""Tests for the generic operators against brute-force reference results."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations, pairwise
from statistics import median

import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_rows
from tillbook.operators.components import connected_components
from tillbook.operators.dedup import deduplicate_by_key
from tillbook.operators.frames import create_small_dataframe
from tillbook.operators.itemsets import Baskets
from tillbook.operators.joins import broadcast_if_small
from tillbook.operators.ranks import histogram_median, with_running_totals
from tillbook.operators.timeline import fill_gaps, with_effective_date


def test_deduplicate_keeps_smallest_row_with_nulls_last(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "a", None),
        ("k", "a", 9),
        ("m", None, None),
    ]
    df = create_small_dataframe(spark, rows, "id string, a string, b int")
    assert collect_sorted_rows(deduplicate_by_key(df, "id")) == [
        ("k", "a", 9),
        ("m", None, None),
    ]


@pytest.mark.parametrize("max_rows", [4, 5])
def test_broadcast_if_small_preserves_rows_at_and_above_threshold(spark, max_rows):
    assert collect_sorted_rows(broadcast_if_small(spark.range(5), max_rows)) == [
        (n,) for n in range(5)
    ]


def test_gaps_between_months_are_filled_with_zeros(spark):
    monthly_df = create_small_dataframe(
        spark, [(date(2025, 12, 1), 5), (date(2026, 3, 1), 7)], "m date, n int"
    )
    filled = collect_sorted_rows(fill_gaps(monthly_df, "m", "month"))
    assert [(month.month, n) for month, n in filled] == [
        (12, 5),
        (1, 0),
        (2, 0),
        (3, 7),
    ]


def test_effective_date_is_inclusive(spark):
    days_df = create_small_dataframe(
        spark, [(date(2026, 1, day),) for day in (1, 2, 3, 9, 9)], "day date"
    )
    versions_df = create_small_dataframe(
        spark, [(date(2026, 1, day),) for day in (2, 2, 5, 20)], "since date"
    )
    matched = collect_sorted_rows(
        with_effective_date(days_df, "day", versions_df, "since")
    )
    assert [(day.day, since.day) for day, since in matched] == [
        (2, 2),
        (3, 2),
        (9, 5),
        (9, 5),
    ]


def test_running_totals_and_medians_are_exact(spark):
    rng = random.Random(2)
    cents = {
        "wide": [
            rng.randrange(-(10**k), 10**k) for k in range(1, 15) for _ in range(9)
        ],
        "one band": [10**9 + rng.randrange(20) for _ in range(41)],
        "tied": [0] * 10,
        "single": [-7],
    }
    values = {
        group: [Decimal(n).scaleb(-2) for n in numbers]
        for group, numbers in cents.items()
    }
    rows = [(group, value) for group in values for value in values[group]]
    histogram_df = (
        create_small_dataframe(spark, rows, "g string, v decimal(38,2)")
        .groupBy("g", "v")
        .count()
    )
    ranked_df = with_running_totals(histogram_df, "g", "v", "count")

    for row in ranked_df.collect():
        assert row.count_below == sum(value < row.v for value in values[row.g])
        assert row.count_total == len(values[row.g])
    medians = dict(ranked_df.groupBy("g").agg(histogram_median("v", "count")).collect())
    assert medians == {group: float(median(values[group])) for group in values}


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(70)),
        *pairwise(rng.sample(range(100, 170), 70)),
        *((250, leaf) for leaf in range(200, 250)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)),
        *[(500, 500), (600, 601), (601, 600)],
    ]
    expected = {node: node for a, b in edges if a != b for node in (a, b)}
    for _ in expected:
        for a, b in edges:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize("short_items", [0, 4, 100])
def test_frequent_itemsets_do_not_depend_on_basket_size_threshold(
    spark, monkeypatch, short_items
):
    monkeypatch.setattr("tillbook.operators.itemsets._TILE_ITEMS", 2)
    rng = random.Random(4)
    item_pool = "aaaabbccdefghijklmnop"
    baskets = [rng.choices(item_pool, k=rng.choice([1, 2, 3, 4, 9])) for _ in range(70)]
    baskets += [list("wxyzw")] * 3 + [list("uv")] * 2 + [list("uvqrs")]
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in set(items)
    ]
    expected = Counter(
        subset
        for items in baskets
        for size in range(2, 10)
        for subset in combinations(sorted(set(items)), size)
    )
    miner = Baskets(
        create_small_dataframe(spark, rows, "basket string, item string"), short_items
    )
    actual = [
        (tuple(sorted(members)), n) for members, n in miner.frequent_sets(3).collect()
    ]
    assert miner.count == len(baskets)
    assert sorted(actual) == sorted(
        (subset, n) for subset, n in expected.items() if n >= 3
    )


def test_large_basket_counts_toward_support_without_pair_explosion(spark):
    # Enumerating all pairs of this basket's 200,000 items would produce 20 billion rows.
    large_basket_df = spark.range(200_000).selectExpr(
        "'giant' AS basket", "string(id) AS item"
    )
    small_basket_rows = [
        (basket, item) for basket in ("x", "y") for item in ("7", "8", "other")
    ]
    items_df = large_basket_df.union(
        create_small_dataframe(spark, small_basket_rows, "basket string, item string")
    )
    pairs_df = Baskets(items_df).frequent_pairs(lit(3))
    assert collect_sorted_rows(pairs_df.select("members", "support")) == [
        (["7", "8"], 3)
    ]
