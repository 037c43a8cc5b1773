"""Exact frequent pair and itemset mining over baskets of any size.

Cost is quadratic in basket size, so short and long baskets are processed separately. Short
baskets are stored as bounded arrays. Long baskets keep one row per item and are checked only for
candidate itemsets that can still reach minimum support. Nothing is capped or sampled.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.functions.aggregates import sum_counts
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join, salted_lookup_join
from tillbook.session import materialize, shuffle_partitions

SHORT_BASKET_ITEMS = 16

# Pair generation for a long basket is split into tiles of about this many items.
_TILE_ITEMS = 64


class Baskets:
    """Frequent itemset miner over ``basket_items``, which must be unique on ``(basket, item)``.

    An itemset is a ``members`` array with the rarest item first. Itemsets are joined on that item
    and extended only with more frequent items, which avoids join fan-out on popular items.
    """

    def __init__(
        self, basket_items: DataFrame, max_short_size: int = SHORT_BASKET_ITEMS
    ):
        basket_items = materialize(basket_items)
        self._sizes = materialize(
            basket_items.groupBy("basket").agg(F.count("*").alias("size"))
        )
        long_sizes = materialize(self._sizes.filter(col("size") > max_short_size))
        self._long = materialize(salted_lookup_join(basket_items, long_sizes, "basket"))
        short_baskets = salted_lookup_join(
            basket_items, long_sizes, "basket", how="left_anti"
        ).groupBy("basket")
        item_arrays = short_baskets.agg(sort_array(collect_list("item")).alias("items"))
        self._short = materialize(item_arrays.select("items"))

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self._sizes.count()

    @cached_property
    def supports(self) -> DataFrame:
        """Per-item counts over all baskets (``support``) and long baskets (``long_support``)."""
        return materialize(
            union_all([self._long, self._short.select(explode("items").alias("item"))])
            .groupBy("item")
            .agg(F.count("*").alias("support"), F.count("size").alias("long_support"))
        )

    def frequent_pairs(self, min_support: Column) -> DataFrame:
        """Return the pairs whose support meets the minimum support of both items.

        ``min_support`` may reference the item's ``support``. The result includes ``rare`` and
        ``common`` structs, each with ``item`` and ``support``, and the pair's ``support``.
        """
        frequent_items = self.supports.withColumn("needed", min_support).filter(
            "support >= needed"
        )
        rare, common = col("rare"), col("common")
        threshold = greatest(rare.needed, common.needed)
        max_long_support = least(rare.long_support, common.long_support)
        both_frequent_in_long = (rare.long_support >= rare.needed) & (
            common.long_support >= common.needed
        )

        long_frequent_items = frequent_items.filter("long_support >= needed").select(
            "item"
        )
        pairs = union_all(
            [self._pairs_in_short(), self._pairs_in_long(long_frequent_items)]
        )
        candidates = materialize(
            _with_item_stats(
                pairs.groupBy("a", "b").agg(F.count("*").alias("support")),
                frequent_items,
            )
            .withColumn(
                "uncounted", when(both_frequent_in_long, 0).otherwise(max_long_support)
            )
            .filter(col("support") + col("uncounted") >= threshold)
            .withColumn("members", array(rare["item"], common["item"]))
        )
        remaining_support = self._count_in_long(candidates.filter("uncounted > 0"))
        return (
            candidates.join(
                remaining_support.withColumnRenamed("support", "rest"),
                "members",
                "left",
            )
            .withColumn("support", col("support") + coalesce("rest", lit(0)))
            .filter(col("support") >= threshold)
            .select("members", "rare", "common", "support")
        )

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return all itemsets of two or more items with ``support`` of at least ``min_support``.

        Uses Apriori (Agrawal and Srikant, 1994): itemsets grow by one item per iteration, since
        every subset of a frequent itemset is frequent.
        """
        level = materialize(
            self.frequent_pairs(lit(min_support)).select("members", "support")
        )
        extensions = level.select(
            col("members")[0].alias("last"), col("members")[1].alias("next")
        )
        levels = [level]
        while not (
            candidates := materialize(_generate_candidates(level, extensions))
        ).isEmpty():
            itemset_size = len(levels) + 2
            partial_counts = [
                self._count_in_short(candidates, itemset_size),
                self._count_in_long(candidates),
            ]
            support_counts = (
                union_all(partial_counts).groupBy("members").agg(*sum_counts("support"))
            )
            level = materialize(support_counts.filter(col("support") >= min_support))
            levels.append(level)
        return union_all(levels)

    def _pairs_in_short(self) -> DataFrame:
        """Explode short baskets into pairs; average fan-out per item is under half the size limit."""
        exploded = self._short.select(
            "items", posexplode("items").alias("position", "a")
        )
        following_items = F.slice("items", col("position") + 2, size("items"))
        return exploded.select("a", explode(following_items).alias("b"))

    def _pairs_in_long(self, long_frequent_items: DataFrame) -> DataFrame:
        """Return one row per long basket and pair of items frequent in long baskets alone.

        These are the only pairs that can be frequent without appearing in a short basket.
        """
        basket_items = lookup_join(
            self._long, long_frequent_items, "item", how="left_semi"
        )
        num_tiles = ceil(col("size") / _TILE_ITEMS)
        tile = pmod(xxhash64("item"), num_tiles).alias("tile")
        left = basket_items.select("basket", tile, col("item").alias("a"))
        all_tiles = explode(sequence(lit(0), num_tiles - 1)).alias("tile")
        right = basket_items.select("basket", all_tiles, col("item").alias("b"))
        repartitioned = left.repartition(
            shuffle_partitions(basket_items.sparkSession), "basket", "tile"
        )
        return (
            repartitioned.join(right, ["basket", "tile"])
            .filter("a < b")
            .select("a", "b")
        )

    def _count_in_short(self, candidates: DataFrame, itemset_size: int) -> DataFrame:
        basket_items = self._short.filter(size("items") >= itemset_size).withColumn(
            "item", explode("items")
        )
        return (
            lookup_join(basket_items, _key_by_rarest_item(candidates), "item")
            .filter(size(array_except("members", "items")) == 0)
            .groupBy("members")
            .agg(F.count("*").alias("support"))
        )

    def _count_in_long(self, candidates: DataFrame) -> DataFrame:
        required_items = lookup_join(
            self._long, _key_by_rarest_item(candidates), "item"
        ).select("basket", "members", explode("members").alias("item"))
        return (
            lookup_join(required_items, self._long, "basket", "item", how="left_semi")
            .groupBy("members", "basket")
            .count()
            .filter(col("count") == size("members"))
            .groupBy("members")
            .agg(F.count("*").alias("support"))
        )


def _key_by_rarest_item(itemsets: DataFrame) -> DataFrame:
    return itemsets.select("members", col("members")[0].alias("item"))


def _with_item_stats(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Replace item IDs ``a`` and ``b`` with ``rare`` and ``common`` structs of item statistics."""
    stats = struct("support", "item", "long_support", "needed")
    for side in ("a", "b"):
        stats_by_item = items.select(col("item").alias(side), stats.alias(f"of_{side}"))
        pairs = lookup_join(pairs, stats_by_item, side)
    return pairs.select(
        least("of_a", "of_b").alias("rare"),
        greatest("of_a", "of_b").alias("common"),
        "support",
    )


def _generate_candidates(itemsets: DataFrame, extensions: DataFrame) -> DataFrame:
    """Generate candidates of size k + 1 whose size-k subsets are all in ``itemsets``."""
    extended = lookup_join(
        itemsets.withColumn("last", element_at("members", -1)), extensions, "last"
    ).select(array_append("members", col("next")).alias("grown"))
    subsets = transform("grown", lambda member: array_remove("grown", member))
    return (
        extended.withColumn("members", explode(subsets))
        .join(itemsets, "members", "left_semi")
        .groupBy(col("grown").alias("members"))
        .count()
        .filter(col("count") == size("members"))
        .select("members")
    )
