"""The models as queries over a directory of raw tables.

The default cutoffs hold out the last full period before the reporting date, so predictions can be
evaluated against actuals. Pass a later cutoff to predict future periods.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.analytics.rfm import rfm_measures
from tillbook.models import (
    categorizer,
    clusters,
    customer_outlook,
    recommender,
    revenue_forecast,
)
from tillbook.rules import REPORTING_DATE
from tillbook.sources.warehouse import Warehouse
from tillbook.staging.shop import Shop

logger = logging.getLogger(__name__)

CUSTOMER_CUTOFF = REPORTING_DATE - timedelta(customer_outlook.HORIZON_DAYS + 1)
REVENUE_CUTOFF = REPORTING_DATE - timedelta(revenue_forecast.HORIZON_DAYS + 1)


def rfm_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster registered buyers into five segments by recency, frequency and monetary value."""
    shop = Shop.in_folder(spark, data_dir)
    return clusters.cluster_customers(rfm_measures(shop.customers, shop.sales, as_of))


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = CUSTOMER_CUTOFF,
) -> DataFrame:
    """Predict each buyer's 90-day churn probability and publish the holdout metrics."""
    histories = customer_outlook.customer_histories(
        Shop.in_folder(spark, data_dir).sales, cutoff
    )
    scores = customer_outlook.churn_scores(histories)
    metrics = customer_outlook.churn_metrics(scores)
    published = Warehouse(spark, target).publish(
        "churn_metrics", metrics, cutoff=cutoff
    )
    logger.info("churn model on held-out data: %s", published.first().asDict())
    return scores.select("customer_id", "recency_days", "churned", "churn_probability")


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Forecast each buyer's gross revenue over the next 90 days to prioritize CRM outreach."""
    histories = customer_outlook.customer_histories(
        Shop.in_folder(spark, data_dir).sales, cutoff
    )
    return customer_outlook.forecast_customer_value(histories)


def forecast_category_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = REVENUE_CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily gross revenue per category as a basis for monthly targets."""
    items = Shop.in_folder(spark, data_dir).categorized_items
    return revenue_forecast.forecast_categories(items, cutoff)


def suggest_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product to fill in missing labels and audit existing ones."""
    return categorizer.suggest_categories(Shop.in_folder(spark, data_dir).catalog)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased, for CRM campaigns."""
    items = Shop.in_folder(spark, data_dir).categorized_items
    return recommender.recommend(items.filter(col("order_date") <= cutoff))
