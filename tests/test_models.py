"""Tests that the models beat simple baselines on held-out data without data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_matches_sql, run_duckdb_query, collect_sorted_rows
from tests.shops import paid_orders, write_tables
from tillbook.models import categorizer, queries
from tillbook.models.customer_outlook import customer_histories
from tillbook.models.recommender import PRIOR_PRODUCTS
from tillbook.registry import with_shared_definitions
from tillbook.staging.shop import Shop

OUTCOMES_SQL = """
    SELECT
        customer_id,
        DATE '2026-01-30' - max(order_date) FILTER (order_date <= '2026-01-30') AS recency_days,
        NOT bool_or(order_date BETWEEN '2026-01-31' AND '2026-04-30') AS churned,
        sum(if(order_date BETWEEN '2025-11-02' AND '2026-01-30', gross, 0)) AS previous_gross,
        sum(if(order_date BETWEEN '2026-01-31' AND '2026-04-30', gross, 0)) AS actual_gross
    FROM sale GROUP BY customer_id HAVING recency_days IS NOT NULL
"""

# Per model: reference SQL for the exact columns, and a predicate the prediction must satisfy.
OUTPUT_EXPECTATIONS = {
    queries.churn_scores: (
        f"SELECT customer_id, recency_days, churned FROM ({OUTCOMES_SQL})",
        "churn_probability BETWEEN 0 AND 1",
    ),
    queries.customer_value_forecast: (
        f"SELECT customer_id, previous_gross, actual_gross FROM ({OUTCOMES_SQL})",
        "predicted_gross BETWEEN 0 AND 1e30",
    ),
    queries.rfm_clusters: (
        """
        SELECT customer_id, DATE '2026-05-01' - max(order_date) AS recency_days,
            count(*) AS frequency, sum(net) AS monetary
        FROM sale SEMI JOIN raw_customers USING (customer_id) GROUP BY ALL
        """,
        "cluster BETWEEN 0 AND 4",
    ),
    queries.forecast_category_revenue: (
        """
        SELECT category, order_date AS forecast_date, coalesce(sum(revenue), 0) AS actual_gross
        FROM (
            SELECT DISTINCT category, DATE '2026-04-03' + unnest(range(28))::INT AS order_date
            FROM categorized_item i WHERE i.order_date <= '2026-04-02'
        )
        LEFT JOIN categorized_item USING (category, order_date) GROUP BY ALL
        """,
        "forecast_gross BETWEEN 0 AND 1e30",
    ),
}


@pytest.fixture(scope="module")
def lone_sale_shop(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("lone"),
        raw_customers=[("c1", None, None, None)],
        raw_products=[("p1", None, "Toys", None)],
        **paid_orders(("o1", "c1", "2020-01-05", "-10")),
    )


@pytest.mark.parametrize("shop", ["dirty_shop", "empty_shop", "lone_sale_shop"])
@pytest.mark.parametrize("query", OUTPUT_EXPECTATIONS)
def test_models_return_complete_and_valid_results_on_edge_cases(
    spark, request, query, shop
):
    data_dir = request.getfixturevalue(shop)
    expected_sql, predicate = OUTPUT_EXPECTATIONS[query]
    result_df = query(spark, data_dir)
    valid_df = result_df.where(predicate).select(result_df.columns[:-1])
    assert_matches_sql(valid_df, data_dir, with_shared_definitions(expected_sql))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.churn_scores, ["customer_id", "churn_probability"]),
        (queries.customer_value_forecast, ["customer_id", "predicted_gross"]),
        (
            queries.forecast_category_revenue,
            ["category", "forecast_date", "forecast_gross"],
        ),
        (queries.recommend_products, ["customer_id", "slot", "product_id", "score"]),
    ],
)
def test_predictions_ignore_data_after_cutoff(
    spark, sample_shops, monkeypatch, query, columns
):
    data_dir = str(sample_shops / "sf0.001")
    cutoff = date(2026, 1, 15)

    def collect_predictions() -> pd.DataFrame:
        return pd.DataFrame(
            collect_sorted_rows(query(spark, data_dir, cutoff=cutoff).select(columns))
        )

    full_data_predictions = collect_predictions()
    truncated_shop = Shop.in_folder(spark, data_dir)
    truncated_shop.ledger = truncated_shop.ledger.where(col("order_date") <= cutoff)
    monkeypatch.setattr(Shop, "in_folder", lambda *_: truncated_shop)
    assert len(full_data_predictions) > 50
    pd.testing.assert_frame_equal(
        collect_predictions(), full_data_predictions, rtol=1e-6
    )


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    margins = np.subtract.outer(
        scores[is_positive].to_numpy(), scores[~is_positive].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def test_churn_scores_beat_baselines_and_report_metrics(spark, sample_shop, warehouse):
    scores = queries.churn_scores(spark, sample_shop, warehouse.path).toPandas()
    expected = {
        "customers": len(scores),
        "model_squared_error": (
            (scores.churn_probability - scores.churned) ** 2
        ).mean(),
        "constant_squared_error": scores.churned.var(ddof=0),
        "model_auc": area_under_curve(scores.churn_probability, scores.churned),
        "recency_auc": area_under_curve(scores.recency_days, scores.churned),
    }
    assert expected["model_auc"] >= expected["recency_auc"]
    assert expected["model_squared_error"] < expected["constant_squared_error"]
    reported = warehouse.table("churn_metrics").read().first().asDict()
    assert reported == pytest.approx(expected, abs=1e-4)


def test_churn_scores_rank_customers_with_short_history(spark, tmp_path):
    order_ages = {"lapsed": [85], "recent": [3], "regular": [80, 50, 20, 2]}
    orders = [
        (
            f"{customer}{age}",
            customer,
            str(queries.CUSTOMER_CUTOFF - timedelta(age)),
            "10",
        )
        for customer in order_ages
        for age in order_ages[customer]
    ]
    scores_df = queries.churn_scores(
        spark, write_tables(tmp_path, **paid_orders(*orders))
    )
    probabilities = dict(scores_df.select("customer_id", "churn_probability").collect())
    assert probabilities["lapsed"] > probabilities["recent"] > probabilities["regular"]


def test_models_train_on_full_history(spark, tmp_path):
    tables = paid_orders(("o1", "c1", "2023-01-05", "1000"))
    data_dir = write_tables(
        tmp_path, raw_products=[("p1", None, "Toys", None)], **tables
    )
    histories_df = customer_histories(
        Shop.in_folder(spark, data_dir).sales, queries.CUSTOMER_CUTOFF
    )
    assert collect_sorted_rows(histories_df.select("periods_back")) == [
        (n,) for n in range(13)
    ]
    forecast_df = queries.forecast_category_revenue(spark, data_dir)
    assert forecast_df.where("forecast_gross > 0").count() == 28


def test_value_forecast_beats_naive_baseline(spark, sample_shops):
    forecast_df = queries.customer_value_forecast(spark, str(sample_shops / "sf0.1"))
    model_error, baseline_error = forecast_df.selectExpr(
        "sum(abs(predicted_gross - actual_gross))",
        "double(sum(abs(previous_gross - actual_gross)))",
    ).first()
    assert model_error <= 0.95 * baseline_error


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, sample_shop):
    daily = run_duckdb_query(
        sample_shop,
        "SELECT category, order_date::TEXT, sum(revenue) FROM categorized_item GROUP BY ALL",
    )
    revenue = {
        (category, day): gross for category, day, gross in daily.itertuples(index=False)
    }
    model_error = baseline_error = 0
    for category, day, actual, forecast in queries.forecast_category_revenue(
        spark, sample_shop
    ).collect():
        weeks_ahead = ((day - queries.REVENUE_CUTOFF).days + 6) // 7
        naive_forecast = revenue.get(
            (category, str(day - timedelta(weeks=weeks_ahead))), 0
        )
        model_error += abs(float(actual) - forecast)
        baseline_error += abs(float(actual) - naive_forecast)
    assert 0 < model_error <= 0.9 * baseline_error


def test_clusters_are_compact_and_non_empty(spark, sample_shop):
    customers = queries.rfm_clusters(spark, sample_shop).toPandas()
    log_rfm = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float).clip(0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std()
    centroids = features.groupby(customers.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.cluster).mean() >= 0.98
    squared_errors = squared_distances[customers.index, customers.cluster]
    assert squared_errors.sum() <= 0.3 * (features.to_numpy() ** 2).sum()


def test_category_suggestions_match_most_existing_labels(spark, sample_shop):
    products = queries.suggest_product_categories(spark, sample_shop).toPandas()
    labeled = products.dropna(subset="current_category")
    assert (labeled.suggested_category == labeled.current_category).mean() >= 0.75
    assert products.suggested_category.isin(labeled.current_category).all()
    assert products.confidence.between(0, 1).all()


def test_category_suggestion_has_no_label_leakage(spark, dirty_shop):
    catalog_df = Shop.in_folder(spark, dirty_shop).catalog
    is_test_product = col("product_id") == catalog_df.first().product_id
    suggestions = []
    for label in (None, "A", "A label of its own"):
        category = when(is_test_product, label).otherwise(col("category"))
        relabeled_df = catalog_df.withColumn("category", category)
        row = (
            categorizer.suggest_categories(relabeled_df).where(is_test_product).first()
        )
        suggestions.append((row.suggested_category, round(row.confidence, 9)))
    assert len(set(suggestions)) == 1


def test_suggestion_is_null_only_when_no_other_product_is_labeled(
    spark, tmp_path, empty_shop
):
    products = [
        ("a", None, " Toys", None),
        ("b", None, "\t", "0"),
        ("c", "Kite", None, "-1"),
    ]
    data_dir = write_tables(tmp_path, raw_products=products)
    assert collect_sorted_rows(queries.suggest_product_categories(spark, data_dir)) == [
        ("a", " Toys", None, None),
        ("b", None, " Toys", 1.0),
        ("c", None, " Toys", 1.0),
    ]
    assert queries.suggest_product_categories(spark, empty_shop).isEmpty()


def get_products_by_customer(data_dir: str, operator: str) -> dict[str, set[str]]:
    rows = run_duckdb_query(
        data_dir, f"FROM categorized_item WHERE order_date {operator} '2026-01-30'"
    )
    return {
        customer: set(group)
        for customer, group in rows.groupby("customer_id").product_id
    }


@pytest.mark.parametrize("shop", ["sample_shop", "dirty_shop", "empty_shop"])
def test_recommendations_fill_slots_with_unpurchased_products(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    purchased = get_products_by_customer(data_dir, "<=")
    sold_products = set().union(*purchased.values())
    recommendations = {customer: [] for customer in purchased}
    for row in queries.recommend_products(spark, data_dir).orderBy("slot").collect():
        recommendations[row.customer_id].append(row)
    for customer, rows in recommendations.items():
        candidates = sold_products - purchased[customer]
        assert [row.slot for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert rows == sorted(rows, key=lambda row: -row.score)


def test_recommendations_match_brute_force_scoring(spark, sample_shops):
    data_dir = str(sample_shops / "sf0.001")
    brute_force_sql = f"""
        WITH owned AS (
            SELECT DISTINCT customer_id, product_id, category
            FROM categorized_item WHERE order_date <= '2026-01-30'
        ),
        product AS (
            SELECT product_id, category, count(*) / sum(count(*)) OVER () AS of_shop,
                count(*) / sum(count(*)) OVER (PARTITION BY category) AS of_category
            FROM owned GROUP BY product_id, category
        ),
        scored AS (
            SELECT *, (coalesce(n, 0) * of_category + {PRIOR_PRODUCTS} * of_shop)
                / (total + {PRIOR_PRODUCTS}) AS score
            FROM (SELECT customer_id, count(*) AS total FROM owned GROUP BY ALL)
            JOIN product ON true
            NATURAL LEFT JOIN (SELECT customer_id, category, count(*) AS n FROM owned GROUP BY ALL)
            ANTI JOIN owned USING (customer_id, product_id)
        )
        SELECT customer_id,
            row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS slot,
            product_id, score
        FROM scored QUALIFY slot <= 10
    """
    recommendations_df = queries.recommend_products(spark, data_dir)
    assert_matches_sql(
        recommendations_df, data_dir, with_shared_definitions(brute_force_sql)
    )


def test_recommendations_beat_popularity_baseline(spark, sample_shop):
    purchased = get_products_by_customer(sample_shop, "<=")
    holdout = get_products_by_customer(sample_shop, ">")
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for customer in purchased.keys() & holdout.keys():
        candidates = [
            product for product in best_sellers if product not in purchased[customer]
        ]
        baseline_hits += len(holdout[customer].intersection(candidates[:10]))
    rows = queries.recommend_products(spark, sample_shop).collect()
    assert (
        sum(row.product_id in holdout.get(row.customer_id, ()) for row in rows)
        >= 1.25 * baseline_hits
    )
