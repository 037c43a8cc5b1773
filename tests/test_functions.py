"""Test edge cases of the column expressions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

from tillbook.functions.aggregates import concat_distinct, top_by
from tillbook.functions.dates import calendar_months_between, is_in_dates, week_label
from tillbook.functions.money import rounded_ratio
from tillbook.functions.text import ascii_lower, is_blank
from tillbook.operators.frames import create_small_dataframe


def evaluate(spark, expression, rows, schema) -> list:
    return [
        row[0]
        for row in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_ratio_is_rounded_once_half_away_from_zero(spark):
    # 49999.96 / 10^7 is 0.004999996, which double rounding would turn into 0.01.
    amounts = [
        "568412.70",
        "-568412.70",
        "0.01",
        "-0.01",
        "0",
        "49999.96",
        "9" * 27 + ".99",
    ]
    cases = [
        (Decimal(amount), count) for amount in amounts for count in (2, 3, -4, 10**7)
    ]

    def compute_expected_ratio(amount: Decimal, count: int) -> Fraction:
        cents = Fraction(amount) * 100 / count
        return Fraction(floor(abs(cents) + Fraction(1, 2)), 100) * (
            1 if cents >= 0 else -1
        )

    ratios = evaluate(
        spark, rounded_ratio("a", "n"), cases, "a decimal(38,2), n bigint"
    )
    assert list(map(Fraction, ratios)) == [
        compute_expected_ratio(*case) for case in cases
    ]


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    rows = [(1, 0), (1, None), (None, 1)]
    assert evaluate(spark, rounded_ratio("a", "n"), rows, "a int, n int") == [None] * 3


def test_week_label_uses_calendar_year_and_iso_week(spark):
    rows = [(date(2024, 12, 30),), (date(2027, 1, 1),), (date(2026, 2, 3),)]
    assert evaluate(spark, week_label("d"), rows, "d date") == [
        "2024-W01",
        "2027-W53",
        "2026-W06",
    ]


def test_calendar_months_between_ignores_day_of_month(spark):
    rows = [
        (date(2026, 1, 1), date(2025, 12, 31)),
        (date(2025, 3, 31), date(2026, 3, 1)),
    ]
    assert evaluate(
        spark, calendar_months_between("a", "b"), rows, "a date, b date"
    ) == [1, -12]


def test_is_in_dates_handles_empty_list_and_min_date(spark):
    rows = [(date.min,), (date(2026, 1, 1),)]
    assert evaluate(spark, is_in_dates("d", []), rows, "d date") == [False, False]
    assert evaluate(spark, is_in_dates("d", [date.min]), rows, "d date") == [
        True,
        False,
    ]


def test_is_blank_matches_only_null_empty_or_unicode_whitespace(spark):
    blank = [None, "", "  ", "\t\n", "\u00a0", "\u3000 ", "\u0085\u2028"]
    non_blank = [" A ", "\u200b", "\x1f"]
    results = evaluate(
        spark, is_blank("t"), [(text,) for text in blank + non_blank], "t string"
    )
    assert results == [True] * len(blank) + [False] * len(non_blank)


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, ascii_lower("t"), [("GİFT É",)], "t string") == ["gİft É"]


def test_top_by_breaks_ties_by_name_ascending_nulls_last(spark):
    schema = "name string, n int"
    assert evaluate(
        spark, top_by("name", "n"), [(None, 2), ("b", 2), ("a", 2)], schema
    ) == ["a"]
    assert evaluate(spark, top_by("name", "n"), [(None, 3), ("a", 2)], schema) == [None]


def test_concat_distinct_skips_nulls(spark):
    expression = concat_distinct("t")
    assert evaluate(
        spark, expression, [("b",), (None,), ("a",), ("b",)], "t string"
    ) == ["a,b"]
    assert evaluate(spark, expression, [(None,)], "t string") == [None]
