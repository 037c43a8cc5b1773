"""Suggest a category for each product from its name tokens and price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    floor,
    lit,
    ln,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    size,
    when,
)

from tillbook.functions.aggregates import top_by
from tillbook.functions.text import is_blank
from tillbook.operators.joins import lookup_join
from tillbook.session import materialize

_SMOOTHING = 0.1
_PRICE_BANDS_PER_DOUBLING = 2


def suggest_categories(catalog: DataFrame) -> DataFrame:
    """Predict each product's most likely category and its probability using naive Bayes.

    The model consists of counts, so subtracting a product's own contribution gives the exact
    leave-one-out model. A labeled product is therefore scored without label leakage, and a
    high-confidence prediction that differs from its label indicates a catalog error.
    """
    products = materialize(
        catalog.select(
            "product_id",
            when(~is_blank("category"), col("category")).alias("current_category"),
            _extract_features().alias("features"),
        )
    )
    product_features = products.select(
        "product_id",
        "current_category",
        size("features").alias("own_features"),
        explode("features").alias("feature"),
    )
    vocab_size = product_features.agg(count_distinct("feature")).scalar()

    label = col("current_category").alias("label")
    feature_counts = (
        product_features.groupBy("feature", label)
        .agg(count("*").alias("uses"))
        .dropna()
    )
    label_counts = products.groupBy(label).agg(
        count("*").alias("members"), F.sum(size("features")).alias("all_uses")
    )

    self_count = col("label").eqNullSafe(col("current_category")).cast("int")
    evidence = (
        lookup_join(product_features, feature_counts, "feature")
        .filter(col("uses") > self_count)
        .groupBy("product_id", "current_category", "own_features", "label")
        .agg(F.sum(log1p((col("uses") - self_count) / _SMOOTHING)).alias("evidence"))
    )
    normalizer = (
        col("all_uses") - self_count * col("own_features") + _SMOOTHING * vocab_size
    )
    log_prior = ln(col("members") - self_count)
    score = log_prior + col("evidence") - col("own_features") * ln(normalizer)
    suggestions = (
        lookup_join(evidence, label_counts, "label")
        .withColumn("score", score)
        .withColumn("best", F.max("score").over(Window.partitionBy("product_id")))
        .groupBy("product_id")
        .agg(
            top_by("label", "score").alias("suggested_category"),
            (1 / F.sum(exp(col("score") - col("best")))).alias("confidence"),
        )
    )
    return products.drop("features").join(suggestions, "product_id", "left")


def _extract_features() -> Column:
    """Extract name tokens, a price band and a constant feature that keeps the array non-empty."""
    tokens = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    price_band = floor(log2("list_price") * _PRICE_BANDS_PER_DOUBLING).cast("string")
    extra_features = array(concat(lit("#price "), price_band), lit("#product"))
    return array_compact(array_union(coalesce(tokens, array()), extra_features))
