"""Recommend products to each customer based on category affinity and product popularity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from tillbook.operators.joins import lookup_join
from tillbook.session import materialize, materialize_in_small_tasks

# Weight of the global popularity prior, as a pseudo-count of purchased products.
PRIOR_PRODUCTS = 5
# Sentinel for the group of all products. It cannot collide, since blank categories get a label.
_ALL_CATEGORIES = ""
# Target maximum number of candidates to score and rank per task.
CANDIDATES_PER_TASK = 2_000_000


def recommend(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` unpurchased products for each customer, ranked by descending score.

    ``purchases`` has ``customer_id``, ``product_id`` and ``category``. A customer is modeled as
    choosing a product group (``shelf``), either a category weighted by their purchase history or
    all products, and then a product in proportion to its buyer count; ``score`` is the resulting
    probability. Only the ``top_k`` most popular unpurchased products in each of the customer's
    groups can qualify, so the result is exact without cross joining customers and the catalog.
    """
    interactions = purchases.select("customer_id", "product_id", "category")
    customer_products = materialize_in_small_tasks(interactions.distinct())
    rankings = materialize(_rank_products_by_popularity(customer_products))

    affinity = when(col("shelf") != _ALL_CATEGORIES, col("owned") * col("shelf_share"))
    weight = affinity.otherwise(0) + PRIOR_PRODUCTS * col("shop_share")
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return materialize_in_small_tasks(
        lookup_join(
            _top_unpurchased_ranks(customer_products, rankings, top_k),
            rankings,
            "shelf",
            "place",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max(weight / (col("all_owned") + PRIOR_PRODUCTS)).alias("score"))
        .select(
            "customer_id",
            row_number().over(rank_window).alias("slot"),
            "product_id",
            "score",
        )
        .filter(col("slot") <= top_k)
    )


def _rank_products_by_popularity(customer_products: DataFrame) -> DataFrame:
    """Compute each product's popularity rank and buyer share, within its category and overall.

    Each window partition is bounded by the catalog size.
    """
    group_window = Window.partitionBy("shelf")
    return (
        customer_products.groupBy("product_id", "category")
        .agg(count("*").alias("buyers"))
        .withColumn("shelf", explode(array("category", lit(_ALL_CATEGORIES))))
        .select(
            "shelf",
            "product_id",
            row_number()
            .over(group_window.orderBy(desc("buyers"), "product_id"))
            .alias("place"),
            (col("buyers") / F.sum("buyers").over(group_window)).alias("shelf_share"),
            (col("buyers") / customer_products.agg(count("*")).scalar()).alias(
                "shop_share"
            ),
        )
    )


def _top_unpurchased_ranks(
    customer_products: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return the top ranks of unpurchased products in each group a customer has purchased from.

    ``taken`` holds at most one integer per catalog product, regardless of purchase volume.
    Ranks are exploded after the last shuffle, where adaptive query execution cannot see the
    fan-out, so the partition count is sized for the worst case: ``top_k`` candidates in both
    groups of each purchased product.
    """
    min_partitions = 2 * top_k * customer_products.count() // CANDIDATES_PER_TASK + 1
    num_partitions = max(
        min_partitions, customer_products.sparkSession.sparkContext.defaultParallelism
    )
    candidate_ranks = sequence(lit(1), col("owned") + top_k)
    top_ranks = F.slice(array_except(candidate_ranks, "taken"), 1, top_k)
    return (
        lookup_join(customer_products, rankings, "product_id")
        .groupBy("customer_id", "shelf")
        .agg(collect_list("place").alias("taken"))
        .repartition(num_partitions, "customer_id")
        .withColumn("owned", size("taken"))
        .withColumn("all_owned", F.max("owned").over(Window.partitionBy("customer_id")))
        .select(
            "customer_id",
            "shelf",
            "owned",
            "all_owned",
            explode(top_ranks).alias("place"),
        )
    )
