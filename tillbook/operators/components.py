"""Connected components by alternating star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tillbook.operators.joins import lookup_join
from tillbook.session import checkpoint


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node ID.

    Each iteration attaches nodes to smaller ones and shortens every path by a constant factor, so
    long paths converge in few iterations. No adjacency list is ever collected in a single task.
    """
    edges = edges_df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = checkpoint(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    components = edges.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    )
    return components.distinct()


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest neighbour, if smaller."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low", how="left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.select("high", explode(array("high", "low")).alias("node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"),
        bool_or(col("node") == col("high")).alias("links_down"),
    )
    return degrees.filter("links_down and links > 1").isEmpty()
