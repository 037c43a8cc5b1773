"""Exact decimal arithmetic on money."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_revenue() -> Column:
    """Return line item revenue: the quantity times the unit price charged."""
    return (col("quantity") * col("unit_price")).cast(MONEY_TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(_to_column(amount).cast(MONEY_TOTAL), lit(0).cast(MONEY_TOTAL))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts; return null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_amounts(*columns: str) -> list[Column]:
    """Sum each amount column, keeping its name and defaulting to 0 for empty or all-null input."""
    return [coalesce_zero(F.sum(column)).alias(column) for column in columns]


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Return the quotient rounded half away from zero; null if the denominator is 0.

    Spark rounds a high-precision decimal quotient to six places, and double rounding can be off
    by a cent. Subtracting the remainder first truncates it exactly to ``scale + 1`` places.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = _to_column(numerator).cast(MONEY_TOTAL) * scale_factor
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return F.round(truncated / scale_factor, scale).cast(DecimalType(38, scale))


def percentage(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return the ratio as an exactly rounded percentage; null if the denominator is 0."""
    return rounded_ratio(
        _to_column(numerator).cast(MONEY_TOTAL) * 100, denominator, scale
    )


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded double; null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
