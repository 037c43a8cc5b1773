"""Forecast daily revenue per category from its recent level and shop-wide weekly seasonality."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from tillbook.functions.dates import days_until
from tillbook.functions.money import coalesce_zero
from tillbook.session import materialize
from tillbook.staging.questions import category_revenue

HORIZON_DAYS = 28

# Short- and long-term half-lives, in days. The level mostly tracks recent weeks, while the weekly
# seasonality and about 5% of the level are based on the full history.
_RECENT_HALF_LIFE, _LASTING_HALF_LIFE = 14, 364
_BASELINE_WEIGHT = 0.002
# Pseudo-count of average days per weekday, which keeps the factors near 1 when history is short.
_PRIOR_DAYS = 2


def forecast_categories(
    categorized_items: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily forecast and actual gross revenue after ``cutoff`` for categories sold by then.

    The level is an exponentially weighted mean in which days without sales count as 0. Weekday
    factors are estimated across all categories, since per-category estimates are mostly noise.
    """
    daily = materialize(category_revenue(categorized_items, "order_date"))
    age = days_until(cutoff, "order_date")
    training = daily.filter(age >= 0)
    gross = col("gross_revenue").cast("double")

    # Build a series of total gross revenue per calendar day, most recent first.
    gross_by_age = dict(training.groupBy(age).agg(F.sum(gross)).collect())
    ages = np.arange(max(gross_by_age, default=0) + 1)
    factors = _weekday_factors(
        ages, np.array([gross_by_age.get(days, 0.0) for days in ages])
    )

    level = F.sum(_level_weight(age) * gross) / float(
        _level_weight(ages) @ factors[ages % 7]
    )
    forecast_days = [
        struct(
            lit(cutoff + timedelta(days)).alias("order_date"),
            lit(float(factors[-days % 7])).alias("factor"),
        )
        for days in range(1, horizon + 1)
    ]
    return (
        training.groupBy("category")
        .agg(greatest(level, lit(0.0)).alias("level"))
        .select("*", inline(array(*forecast_days)))
        .join(daily, ["category", "order_date"], "left")
        .select(
            "category",
            col("order_date").alias("forecast_date"),
            coalesce_zero("gross_revenue").alias("actual_gross"),
            (col("level") * col("factor")).alias("forecast_gross"),
        )
    )


def _level_weight(age):
    """Return a day's weight in the level estimate. ``age`` can be a Column or a NumPy array."""
    return 0.5 ** (age / _RECENT_HALF_LIFE) + _BASELINE_WEIGHT * 0.5 ** (
        age / _LASTING_HALF_LIFE
    )


def _weekday_factors(ages: np.ndarray, gross: np.ndarray) -> np.ndarray:
    """Compute the seasonal factor for each day of the week, relative to an average day."""
    weights = 0.5 ** (ages / _LASTING_HALF_LIFE)
    weighted_days = np.bincount(ages % 7, weights, 7)
    weighted_gross = np.bincount(ages % 7, weights * gross, 7).clip(0)
    normalized_gross = (
        weighted_gross / (weighted_gross.sum() or 1) * weighted_days.sum()
    )
    factors = (normalized_gross + _PRIOR_DAYS) / (weighted_days + _PRIOR_DAYS)
    return factors / factors.mean()
