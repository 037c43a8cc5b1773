"""Queries that run data quality detectors, checks and corrections on a directory of raw tables.

Corrections never modify the raw tables. They are published to the warehouse at ``target``, or to
a temporary warehouse by default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import union_all
from tillbook.quality import catalog, payments
from tillbook.quality.profile import profile_columns
from tillbook.rules import REPORTING_DATE
from tillbook.sources.schemas import ORDERS, PRODUCT_SNAPSHOTS, RAW_TABLES
from tillbook.sources.warehouse import Warehouse, open_tables
from tillbook.staging.products import label_uncategorized
from tillbook.staging.shop import Shop


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count, range and most frequent value of every raw column."""
    return profile_columns(open_tables(spark, data_dir))


def classify_multi_capture_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders with multiple captures as instalments or suspected duplicates."""
    return payments.classify_multi_capture_orders(
        Shop.in_folder(spark, data_dir).payments
    )


def capture_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose captured amount does not match their gross revenue."""
    return payments.capture_mismatches(Shop.in_folder(spark, data_dir).sales)


def refunds_by_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunds by reason, reporting canceled and delivered orders separately."""
    shop = Shop.in_folder(spark, data_dir)
    return payments.refunds_by_order_status(shop.refunds, shop.ledger)


def audit_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return canceled orders with a refund due and orders whose refunds exceed their captures."""
    shop = Shop.in_folder(spark, data_dir)
    return payments.refund_audit(shop.source.read(ORDERS), shop.payments, shop.refunds)


def remove_duplicate_captures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the deduplicated payments, along with the removed rows for review."""
    raw = Shop.in_folder(spark, data_dir).payments
    warehouse = Warehouse(spark, target)
    deduped = warehouse.publish(
        "payments_without_duplicates", payments.deduplicate_captures(raw)
    )
    warehouse.publish(
        "removed_duplicate_captures", payments.removed_duplicate_captures(raw, deduped)
    )
    return deduped


def mark_refunded_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish payments with the captures of canceled, fully refunded orders set to ``refunded``."""
    shop = Shop.in_folder(spark, data_dir)
    updated = payments.mark_refunded(shop.payments, shop.ledger)
    return Warehouse(spark, target).publish("payments_with_refund_status", updated)


def reclassify_gift_cards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish products with gift cards as ``Vouchers`` and return the change in category mix."""
    shop = Shop.in_folder(spark, data_dir)
    corrected = label_uncategorized(
        catalog.categorize_by_name(shop.catalog, "gift card", "Vouchers")
    )
    published = Warehouse(spark, target).publish("dim_products_corrected", corrected)
    return catalog.category_mix_change(shop.products, published, shop.sold_items)


def new_uncategorized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that are newly uncategorized since the previous catalog load."""
    shop = Shop.in_folder(spark, data_dir)
    return catalog.newly_uncategorized(
        shop.catalog, shop.source.read(PRODUCT_SNAPSHOTS)
    )


def item_discounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the order items with an explicit discount amount."""
    shop = Shop.in_folder(spark, data_dir)
    enriched = catalog.with_discounts(shop.items, shop.catalog)
    return Warehouse(spark, target).publish("order_items_with_discounts", enriched)


def price_divergence_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list price mismatches as of the order date, so later price changes are not flagged."""
    shop = Shop.in_folder(spark, data_dir)
    snapshots = shop.source.read(PRODUCT_SNAPSHOTS)
    return catalog.price_divergence_as_of(shop.items, shop.ledger, snapshots)
