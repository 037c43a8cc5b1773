"""The order ledger: one row per order with its item, payment and refund totals.

Each input is pre-aggregated by order before the shuffle, and the four results are co-partitioned
for the joins. This avoids join fan-out from multiple payments, skew from very large orders, and
shuffling any table twice. Filtering the ledger by the rules in :mod:`tillbook.rules` lets Spark
convert the outer joins to inner joins and eliminate the unused ones.

``key`` is the order ID, optionally with extra columns to keep multiple versions of an order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tillbook import rules
from tillbook.functions.dates import month_label
from tillbook.functions.money import line_revenue, coalesce_zero, total
from tillbook.operators.dedup import deduplicate_by_key
from tillbook.operators.joins import fits_broadcast, lookup_join

ORDER_KEY = ("order_id",)
REVENUE_COLUMNS = ("gross_revenue", "total_refunds", "net_revenue")


def captured_per_order(
    payments: DataFrame, key: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Sum captured payments, including instalments, for each order that has any."""
    captures = payments.filter(rules.is_capture())
    return captures.groupBy(*key).agg(total("amount").alias("total_captured"))


def refunded_per_order(refunds: DataFrame, key: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Sum refunds for each order that has any, regardless of order status."""
    return refunds.groupBy(*key).agg(total("amount").alias("total_refunded"))


def items_per_order(items: DataFrame, key: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Sum quantity and gross revenue at the charged prices for each order with line items."""
    return items.groupBy(*key).agg(
        F.sum("quantity").alias("total_items"),
        total(line_revenue()).alias("gross_revenue"),
    )


def group_by_order(subtotals: DataFrame, gather: bool) -> GroupedData:
    """Group per-category or per-payment-method subtotals by order.

    With few rows per order, partial aggregation gains little. ``gather`` repartitions first, as
    plain rows are much smaller to shuffle than single-element arrays. Collecting the arrays then
    needs an extra sort, unless the job runs under :func:`~tillbook.session.sorted_aggregation`.
    """
    return (subtotals.repartition("order_id") if gather else subtotals).groupBy(
        "order_id"
    )


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``quantity`` and ``revenue`` per order and ``category`` (null for unknown products)."""
    category_lookup = products.select("product_id", "category")
    agg_exprs = [F.sum("quantity").alias("quantity"), total("revenue").alias("revenue")]
    line_items = items.withColumn("revenue", line_revenue())
    if not fits_broadcast(category_lookup):
        line_items = line_items.groupBy("order_id", "product_id").agg(*agg_exprs)
    categorized = lookup_join(line_items, category_lookup, "product_id", how="left")
    return categorized.groupBy("order_id", "category").agg(*agg_exprs)


def categories_per_order(
    items: DataFrame, products: DataFrame, gather: bool = False
) -> DataFrame:
    """Like :func:`items_per_order`, plus a ``categories`` array of revenue per known category."""
    return group_by_order(order_categories(items, products), gather).agg(
        F.sum("quantity").alias("total_items"),
        total("revenue").alias("gross_revenue"),
        category_breakdown("revenue"),
    )


def category_breakdown(revenue_column: str) -> Column:
    """Collect an order's per-category rows into a ``categories`` array, skipping null ones."""
    entry = struct("category", col(revenue_column).alias("revenue"))
    return collect_list(when(col("category").isNotNull(), entry)).alias("categories")


def methods_per_order(payments: DataFrame, gather: bool = False) -> DataFrame:
    """Like :func:`captured_per_order`, plus a ``methods`` array of capture counts per method."""
    per_method = (
        payments.filter(rules.is_capture())
        .groupBy("order_id", "payment_method")
        .agg(count("*").alias("captures"), total("amount").alias("amount"))
    )
    return group_by_order(per_method, gather).agg(
        total("amount").alias("total_captured"),
        collect_list(struct("payment_method", "captures")).alias("methods"),
    )


def order_ledger(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    key: Sequence[str] = ORDER_KEY,
) -> DataFrame:
    """Return all orders, valid or not, with totals. Refunds are attributed to the order date."""
    item_totals = items_per_order(items, key)
    capture_totals = captured_per_order(payments, key)
    return ledger_from_totals(
        orders, item_totals, capture_totals, refunded_per_order(refunds, key), key
    )


def ledger_from_totals(
    orders: DataFrame,
    item_totals: DataFrame,
    capture_totals: DataFrame,
    refund_totals: DataFrame,
    key: Sequence[str] = ORDER_KEY,
) -> DataFrame:
    """Build the ledger from items, captures and refunds already aggregated per order."""
    # Inner joins infer this filter. Making it explicit lets all uses of a ledger share one shuffle.
    headers = orders.drop("canceled_at").filter(col("order_id").isNotNull())
    ledger = deduplicate_by_key(headers, *key)
    for totals in (
        capture_totals.withColumn("has_capture", lit(True)),
        item_totals.withColumn("has_items", lit(True)),
        refund_totals,
    ):
        # Both sides grow with the data and are co-partitioned, so a broadcast gains nothing.
        ledger = ledger.join(totals.hint("merge"), list(key), "left")
    refund_amount = coalesce_zero("total_refunded")
    return ledger.withColumns(
        {
            "order_month": month_label("order_date"),
            "has_capture": col("has_capture").isNotNull(),
            "has_items": col("has_items").isNotNull(),
            "total_refunds": refund_amount,
            "net_revenue": col("gross_revenue") - refund_amount,
        }
    ).drop("total_refunded")


def with_breakdown_rows(ledger: DataFrame, breakdown: str, key: str) -> DataFrame:
    """Explode ``breakdown`` into a parent row plus one detail row per array element.

    In detail rows, all parent columns except ``key`` are null. One aggregation can then compute
    both order totals and breakdown totals without a second pass.
    """
    entries = array_prepend(coalesce(breakdown, array()), lit(None))
    parent_cols = [name for name in ledger.columns if name not in (breakdown, key)]
    return ledger.withColumn(breakdown, explode(entries)).select(
        key,
        *(when(isnull(breakdown), col(c)).alias(c) for c in parent_cols),
        f"{breakdown}.*",
    )


def first_purchases(valid_orders: DataFrame) -> DataFrame:
    """Return each customer's first valid order date. Orders without items also count."""
    return valid_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
