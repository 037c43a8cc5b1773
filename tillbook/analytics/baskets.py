"""Market basket analysis. A basket is the set of product IDs in one sale."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from tillbook.functions.money import fraction
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import Baskets
from tillbook.operators.joins import lookup_join, salted_lookup_join
from tillbook.session import materialize


def build_sale_baskets(items: DataFrame, valid_orders: DataFrame) -> Baskets:
    """Build one basket per sale, including products missing from the catalog."""
    sold = salted_lookup_join(
        items, valid_orders.select("order_id"), "order_id", how="left_semi"
    )
    return Baskets(
        sold.select("order_id", "product_id").distinct().toDF("basket", "item")
    )


def _min_support_count(baskets: Baskets, min_orders: int, min_support: Fraction) -> int:
    return max(min_orders, ceil(baskets.count * min_support))


def product_pairs(
    baskets: Baskets, min_orders: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return frequent product pairs with their lift and confidence in both directions."""
    pairs = baskets.frequent_pairs(
        lit(_min_support_count(baskets, min_orders, min_support))
    )
    item_structs = [
        struct(f"{side}.item", f"{side}.support") for side in ("rare", "common")
    ]
    a = least(*item_structs)
    b = greatest(*item_structs)
    confidence = fraction("support", a.support)
    return pairs.select(
        a["item"].alias("product_a"),
        b["item"].alias("product_b"),
        col("support").alias("pair_orders"),
        a.support.alias("orders_a"),
        b.support.alias("orders_b"),
        confidence.alias("confidence_a_to_b"),
        fraction("support", b.support).alias("confidence_b_to_a"),
        (confidence * baskets.count / b.support).alias("lift"),
    )


def product_sets(
    baskets: Baskets, min_orders: int = 5, min_support: Fraction = Fraction(1, 5_000)
) -> DataFrame:
    """Return all frequent itemsets of two or more products."""
    return baskets.frequent_sets(
        _min_support_count(baskets, min_orders, min_support)
    ).select(
        sort_array("members").alias("product_ids"),
        size("members").alias("set_size"),
        col("support").alias("order_count"),
    )


def affinity_groups(
    baskets: Baskets, min_orders: int = 3, min_jaccard_pct: int = 3
) -> DataFrame:
    """Assign each sold product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_orders`` baskets and their
    Jaccard similarity is at least ``min_jaccard_pct`` percent. The pair's support must then also
    reach that percentage of each product's support, which is used to prune candidate pairs.
    """
    min_count = greatest(
        lit(min_orders), expr(f"(support * {min_jaccard_pct} + 99) div 100")
    )
    union_count = col("rare.support") + col("common.support") - col("support")
    edges = materialize(
        baskets.frequent_pairs(min_count)
        .filter(100 * col("support") >= min_jaccard_pct * union_count)
        .select(col("rare.item").alias("a"), col("common.item").alias("b"))
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("link_count"))
    )
    components = connected_components(edges, "a", "b")
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    connected_nodes = lookup_join(components, component_sizes, "component").join(
        degrees, "node"
    )
    return (
        baskets.supports.join(connected_nodes, col("item") == col("node"), "left")
        .select(
            col("item").alias("product_id"),
            coalesce("component", "item").alias("group_id"),
            "group_size",
            "link_count",
        )
        .fillna({"group_size": 1, "link_count": 0})
    )
