"""Predict each customer's churn probability and spend for the next period.

The models are trained on earlier cutoffs whose label windows end by the prediction cutoff. Data
after that cutoff is used only for evaluation.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    ln,
    sequence,
    tanh,
    var_pop,
    when,
)

from tillbook.functions.dates import days_until
from tillbook.functions.money import fraction, coalesce_zero, total
from tillbook.operators.ranks import with_running_totals
from tillbook.session import checkpoint, materialize_in_small_tasks

HORIZON_DAYS = 90

# Half-life of the sample weights for earlier cutoffs.
_HALF_LIFE_DAYS = 364
# Regularization strength toward the prior. With no training history, only the prior is used.
_L2_PENALTY = 1.0
_PRIOR_LOG_ODDS = "ln(1 / (pace + 0.01))"
_MAX_NEWTON_STEPS = 40
_LOSS_TOLERANCE = 1e-4
# Pseudo-count of orders that smooths a customer's average order value toward the global average.
_PRIOR_ORDERS = 2
# Assumed customer tenure before the first sale, as a fraction of the horizon.
_PRIOR_TENURE = 2 / 3


def customer_histories(
    sales: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build each buyer's features and labels as of ``periods_back`` horizons before the cutoff.

    The cutoffs go back to each buyer's first sale, with a sample ``weight`` that decays with age.
    ``pace`` is the exponentially weighted order rate per horizon, with a half-life of one horizon.

    Sales are pre-aggregated to at most one row per buyer and day. Rows are exploded per cutoff
    only after repartitioning by customer, so each task holds only its own buyers' histories.
    """
    daily_sales = sales.groupBy("customer_id", "order_date").agg(
        count("*").alias("placed"), total("gross_revenue").alias("gross_revenue")
    )
    age = col("age")
    gross = col("gross_revenue")
    num_orders = col("placed")
    past_age = when(age >= 0, age)
    weighted_orders = F.sum(num_orders * F.pow(0.5, past_age / horizon))
    weighted_time = (1 - F.pow(0.5, F.max(past_age) / horizon + _PRIOR_TENURE)) / ln(
        lit(2)
    )
    max_periods_back = greatest(
        floor(days_until(cutoff, "order_date") / horizon) + 1, lit(0)
    )
    return materialize_in_small_tasks(
        daily_sales.repartition("customer_id")
        .withColumn(
            "periods_back", explode(sequence(lit(0), max_periods_back.cast("int")))
        )
        .withColumn(
            "age", days_until(cutoff, "order_date") - col("periods_back") * horizon
        )
        .filter(age >= -horizon)
        .groupBy("customer_id", "periods_back")
        .agg(
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            F.sum(when(age >= 0, num_orders).otherwise(0)).alias("orders"),
            F.sum(when(past_age < horizon, num_orders).otherwise(0)).alias(
                "recent_orders"
            ),
            (weighted_orders / weighted_time).alias("pace"),
            F.sum(when(age >= 0, gross)).cast("double").alias("past_gross"),
            coalesce_zero(F.sum(when(past_age < horizon, gross))).alias(
                "previous_gross"
            ),
            (count_if(age < 0) == 0).alias("churned"),
            coalesce_zero(F.sum(when(age < 0, gross))).alias("actual_gross"),
        )
        .filter("orders > 0")
        .withColumn(
            "weight", F.pow(0.5, col("periods_back") * horizon / _HALF_LIFE_DAYS)
        )
    )


def churn_scores(histories: DataFrame) -> DataFrame:
    """Return the histories at the cutoff with a ``churn_probability`` from logistic regression.

    The prior sets the repurchase odds to the customer's order rate (``pace``). The regression fits
    a correction to that offset, so the same model works with any amount of history.
    """
    feature_columns = ("recency_days", "tenure_days", "orders", "recent_orders", "pace")
    features = [
        "1",
        *(f"log1p({name})" for name in feature_columns),
        "log1p(recency_days * orders / (tenure_days + 30))",
        _PRIOR_LOG_ODDS,
    ]
    log_odds = _fit_logistic_regression(histories.filter("periods_back > 0"), features)
    return histories.filter("periods_back = 0").withColumn(
        "churn_probability", _sigmoid(log_odds)
    )


def _fit_logistic_regression(training: DataFrame, features: list[str]) -> Column:
    """Fit an L2-regularized model with Newton's method and return its log-odds expression.

    Each iteration runs one aggregation. A step that increases the loss is halved.
    """
    num_features = len(features)
    examples = training.selectExpr(
        "*", *(f"double({f}) AS x{n}" for n, f in enumerate(features))
    )
    upper_indices = np.triu_indices(num_features)
    aggs = [
        "sum(weight * (greatest(z, 0) + log1p(exp(-abs(z))) - z * int(churned)))",
        *(f"sum(weight * (p - int(churned)) * x{n})" for n in range(num_features)),
        *(
            f"sum(weight * p * (1 - p) * x{m} * x{n})"
            for m, n in zip(*upper_indices, strict=True)
        ),
    ]

    def log_odds(weights: np.ndarray) -> Column:
        terms = [
            f"{weight:.17e} * {f}" for weight, f in zip(weights, features, strict=True)
        ]
        return expr(" + ".join([_PRIOR_LOG_ODDS, *terms]))

    weights, step, best_loss = np.zeros(num_features), np.zeros(num_features), np.inf
    for _ in range(_MAX_NEWTON_STEPS):
        trial = weights + step
        scored = examples.withColumn("z", log_odds(trial)).withColumn(
            "p", _sigmoid(col("z"))
        )
        totals = np.array([value or 0.0 for value in scored.selectExpr(*aggs).first()])
        loss = totals[0] + _L2_PENALTY * trial @ trial / 2
        if loss > best_loss:
            step /= 2
            continue
        gradient = totals[1 : num_features + 1] + _L2_PENALTY * trial
        hessian = np.zeros((num_features, num_features))
        hessian[upper_indices] = hessian.T[upper_indices] = totals[num_features + 1 :]
        weights, best_loss = trial, loss
        step = -np.linalg.solve(hessian + _L2_PENALTY * np.eye(num_features), gradient)
        if -step @ gradient <= _LOSS_TOLERANCE * loss:
            break
    return log_odds(weights + step)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def churn_metrics(scores: DataFrame) -> DataFrame:
    """Return one row of metrics comparing the model to recency-only and best-constant baselines."""
    churned = col("churned").cast("double")
    histogram = (
        scores.select(
            "churned",
            F.round("churn_probability", 6).alias("model"),
            col("recency_days").cast("double").alias("recency"),
        )
        .unpivot("churned", None, "scorer", "score")
        .groupBy("scorer", "score")
        .agg(F.sum(churned).alias("gone"), F.sum(1 - churned).alias("stayed"))
    )
    negatives_below = col("stayed_below") + col("stayed") / 2
    auc = fraction(
        F.sum(col("gone") * negatives_below), F.sum("gone") * F.sum("stayed")
    )
    auc_by_scorer = checkpoint(
        with_running_totals(histogram, "scorer", "score", "stayed")
        .groupBy("scorer")
        .agg(auc.alias("auc"))
    )
    errors = scores.agg(
        count("*").alias("customers"),
        avg(F.pow(col("churn_probability") - churned, 2)).alias("model_squared_error"),
        var_pop(churned).alias("constant_squared_error"),
    )
    return errors.withColumns(
        {
            f"{scorer}_auc": auc_by_scorer.filter(col("scorer") == scorer)
            .select("auc")
            .scalar()
            for scorer in ("model", "recency")
        }
    )


def forecast_customer_value(histories: DataFrame) -> DataFrame:
    """Forecast next-period gross revenue as repurchase probability times expected spend.

    Expected spend is the customer's order rate times average order value, calibrated against the
    actual spend of retained customers in earlier periods.
    """
    retained = histories.filter("periods_back > 0 and not churned")
    weight = col("weight")
    current = histories.filter("periods_back = 0")
    global_avg = (
        current.agg(fraction(F.sum("past_gross"), F.sum("orders"))).first()[0] or 0.0
    )
    avg_order_value = (col("past_gross") + _PRIOR_ORDERS * global_avg) / (
        col("orders") + _PRIOR_ORDERS
    )
    run_rate = col("pace") * greatest(avg_order_value, lit(0.0))
    calibration_ratio = fraction(
        F.sum(weight * col("actual_gross")), F.sum(weight * run_rate)
    )
    scale = retained.agg(coalesce(calibration_ratio, lit(1.0))).first()[0]
    predicted_gross = (1 - col("churn_probability")) * run_rate * max(scale, 0.0)
    return churn_scores(histories).select(
        "customer_id",
        "previous_gross",
        "actual_gross",
        predicted_gross.alias("predicted_gross"),
    )
