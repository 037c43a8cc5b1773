"""The order fact mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    lit,
    size,
    sort_array,
    when,
    year,
)

from tillbook import rules
from tillbook.functions.aggregates import sum_counts, concat_distinct, top_by
from tillbook.functions.dates import month_label, week_label, weekday_name
from tillbook.functions.money import line_revenue, coalesce_zero, total, sum_amounts
from tillbook.operators.joins import lookup_join
from tillbook.sources.schemas import ORDERS
from tillbook.staging import orders
from tillbook.staging.orders import REVENUE_COLUMNS, first_purchases
from tillbook.staging.shop import Shop


def product_mix_per_order(
    items: DataFrame, products: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute each order's units, distinct products, gross revenue and top category by revenue.

    Unknown products count toward the totals but not the category ranking. Rows are pre-aggregated
    by category before grouping by order, so an order with many products does not cause task skew.
    ``extra_aggs`` are additional aggregates over the order's categories.
    """
    per_product = items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("total_items"),
        total(line_revenue()).alias("gross_revenue"),
    )
    sums = [
        *sum_counts("total_items", "distinct_products"),
        *sum_amounts("gross_revenue"),
    ]
    top_category = top_by(
        "category", "gross_revenue", where=col("category").isNotNull()
    )
    per_category = (
        lookup_join(
            per_product,
            products.select("product_id", "category"),
            "product_id",
            how="left",
        )
        .withColumn("distinct_products", lit(1))
        .groupBy("order_id", "category")
        .agg(*sums)
    )
    by_order = orders.group_by_order(per_category, gather=True)
    return by_order.agg(*sums, top_category.alias("primary_category"), *extra_aggs)


def sales_with_product_mix(
    valid_orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    is_stored: bool = False,
) -> DataFrame:
    """Join each sale to its product mix. Item totals come from the mix, so items are scanned once.

    A persisted ledger (``is_stored``) already has the totals, so selecting only those avoids
    scanning the items.
    """
    sales = valid_orders.filter("has_items").drop("has_items")
    if "primary_category" in sales.columns:
        return sales
    product_mix = product_mix_per_order(items, products).hint("merge")
    item_total_columns = ["total_items", "gross_revenue"]
    if is_stored:
        # Match the product mix, where items with a null quantity or price sum to 0.
        sales = sales.fillna(0, "total_items").withColumn(
            "gross_revenue", coalesce_zero("gross_revenue")
        )
        sales = sales.join(product_mix.drop(*item_total_columns), "order_id", "left")
    else:
        sales = valid_orders.drop("has_items", *item_total_columns).join(
            product_mix, "order_id"
        )
    return sales.withColumn("net_revenue", col("gross_revenue") - col("total_refunds"))


def payment_methods_per_order(payments: DataFrame) -> DataFrame:
    """Return each order's captured payment methods (sorted, comma-separated) and total amount."""
    captures = payments.filter(rules.is_capture())
    return captures.groupBy("order_id").agg(
        concat_distinct("payment_method").alias("payment_methods"),
        total("amount").alias("total_captured"),
    )


def ledger_with_dimensions(shop: Shop) -> DataFrame:
    """Build the detailed ledger with each order's product mix and ``payment_methods``.

    Once persisted, it feeds all marts, so none has to re-aggregate items or payments.
    """
    categories = orders.category_breakdown("gross_revenue")
    product_mix = product_mix_per_order(shop.items, shop.products, categories)
    methods = sort_array(array_compact("methods.payment_method"))
    capture_totals = orders.methods_per_order(shop.payments, gather=True).withColumn(
        "payment_methods", when(size(methods) > 0, array_join(methods, ","))
    )
    refund_totals = orders.refunded_per_order(shop.refunds)
    return orders.ledger_from_totals(
        shop.source.read(ORDERS), product_mix, capture_totals, refund_totals
    )


def with_derived_columns(sales: DataFrame) -> DataFrame:
    """Add the fact columns derived from a sale's date, gross revenue and refunds.

    Recomputing them after a shuffle lets Spark prune them from the shuffled data.
    """
    return sales.withColumns(
        {
            "order_month": month_label("order_date"),
            "order_year": year("order_date"),
            "order_week": week_label("order_date"),
            "day_of_week": weekday_name("order_date"),
            "has_refund": col("total_refunds") > 0,
            "net_revenue": col("gross_revenue") - col("total_refunds"),
        }
    )


def fact_orders(
    valid_orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    is_stored: bool = False,
) -> DataFrame:
    """Return one row per sale with all its dimensions, including sales to unregistered customers.

    Orders from :func:`ledger_with_dimensions` already have their product mix and payment methods.
    """
    buyers = first_purchases(valid_orders).join(customers, "customer_id", "left")
    sales = sales_with_product_mix(valid_orders, items, products, is_stored)
    if "payment_methods" not in sales.columns:
        methods = payment_methods_per_order(payments)
        sales = sales.drop("total_captured").join(
            methods.hint("merge"), "order_id", "left"
        )
    return with_derived_columns(
        lookup_join(sales, buyers, "customer_id", how="left")
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        "order_month",
        "order_year",
        "order_week",
        "day_of_week",
        "customer_name",
        "country",
        "signup_date",
        (col("order_date") == col("first_order_date")).alias("is_new_customer"),
        col("status").alias("order_status"),
        "total_items",
        "distinct_products",
        "primary_category",
        "payment_methods",
        "has_refund",
        *REVENUE_COLUMNS,
        "total_captured",
    )
