"""Data quality checks and corrections for product categories and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from tillbook.functions.money import MONEY_TOTAL, coalesce_zero, total
from tillbook.functions.text import ascii_lower, is_blank
from tillbook.operators.dedup import deduplicate_by_key
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join, salted_lookup_join
from tillbook.operators.timeline import with_effective_date
from tillbook.quality.detectors import off_list_price


def categorize_by_name(catalog: DataFrame, phrase: str, category: str) -> DataFrame:
    """Set ``category`` on uncategorized products whose name contains ``phrase``, ignoring case."""
    matches = ascii_lower("product_name").contains(ascii_lower(lit(phrase)))
    corrected = when(is_blank("category") & matches, category).otherwise(
        col("category")
    )
    return catalog.withColumn("category", corrected)


def category_mix_change(
    before: DataFrame, after: DataFrame, sold_items: DataFrame
) -> DataFrame:
    """Compare product count and gross revenue by category across two product dimension versions."""
    revenue = sold_items.groupBy("product_id").agg(total("revenue").alias("revenue"))
    versions = union_all(
        [
            before.withColumn("is_after", lit(False)),
            after.withColumn("is_after", lit(True)),
        ]
    )
    filters = {"before": ~col("is_after"), "after": col("is_after")}
    return (
        versions.join(revenue, "product_id", "left")
        .groupBy("category")
        .agg(
            *(
                count_if(cond).alias(f"products_{name}")
                for name, cond in filters.items()
            ),
            *(
                coalesce_zero(F.sum(when(cond, col("revenue")))).alias(f"gross_{name}")
                for name, cond in filters.items()
            ),
        )
    )


def newly_uncategorized(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return uncategorized products that are new or had a category in the latest snapshot."""
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0]
    latest_snapshot = snapshots.filter(col("snapshot_date") == lit(latest_date))
    previous = deduplicate_by_key(latest_snapshot, "product_id").select(
        "product_id", col("category").alias("previous_category"), "snapshot_date"
    )
    is_new = col("snapshot_date").isNull()
    return (
        catalog.filter(is_blank("category"))
        .join(previous, "product_id", "left")
        .filter(is_new | ~is_blank("previous_category"))
        .select(
            "product_id",
            "product_name",
            "list_price",
            when(is_new, "new_product").otherwise("category_lost").alias("alert"),
            "previous_category",
        )
    )


def with_discounts(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each item's list price and discount amount. Items sold above list get a zero discount."""
    prices = catalog.select("product_id", "list_price")
    unit_discount = col("list_price") - least("unit_price", "list_price")
    discount = (unit_discount * col("quantity")).cast(MONEY_TOTAL)
    priced_items = salted_lookup_join(items, prices, "product_id", how="left")
    return priced_items.withColumn("discount_amount", discount)


def price_divergence_as_of(
    items: DataFrame, ledger: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return items whose unit price diverges from the list price as of their order date."""
    orders = with_effective_date(
        ledger.select("order_id", "order_date"),
        "order_date",
        snapshots,
        "snapshot_date",
    )
    join_keys = ("product_id", "snapshot_date")
    prices = deduplicate_by_key(snapshots, *join_keys).select(*join_keys, "list_price")
    priced_items = lookup_join(
        salted_lookup_join(items, orders, "order_id"), prices, *join_keys
    )
    return off_list_price(priced_items, "order_date", "snapshot_date")
