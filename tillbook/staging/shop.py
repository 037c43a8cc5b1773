"""Cleaned shop data used as the input to all reports."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillbook import rules
from tillbook.functions.money import line_revenue
from tillbook.operators.dedup import deduplicate_by_key
from tillbook.operators.joins import lookup_join, salted_lookup_join
from tillbook.session import materialize, sorted_aggregation
from tillbook.sources.inputs import TableSource
from tillbook.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REFUNDS,
)
from tillbook.sources.warehouse import open_tables
from tillbook.staging import orders
from tillbook.staging.products import label_uncategorized


class Shop:
    """Lazy DataFrames over a snapshot of the raw tables.

    Customers, products and orders are deduplicated by ID. Items, payments and refunds are not,
    so their duplicate rows count toward the totals.
    """

    def __init__(self, source: TableSource):
        self.source = source
        self.spark = source.spark
        self.has_stored_ledger = False

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Create a shop from the raw tables in a warehouse or Parquet folder."""
        return cls(open_tables(spark, data_dir))

    def with_stored_ledger(self, ledger: DataFrame | None = None) -> "Shop":
        """Return a copy of this shop with a materialized ledger, for jobs with multiple outputs.

        If provided, ``ledger`` replaces the detailed ledger and may have extra columns.
        """
        if ledger is None:
            capture_totals = orders.methods_per_order(self.payments, gather=True)
            ledger = self._ledger_with(capture_totals, gather=True)
        shop = Shop(self.source)
        shop.has_stored_ledger = True
        with sorted_aggregation(self.spark):
            shop.detailed_ledger = materialize(ledger)
        shop.categorized_ledger = shop.detailed_ledger.drop("methods")
        shop.ledger = shop.categorized_ledger.drop("categories")
        shop.sold_categories = shop.categorized_ledger.filter(rules.is_valid()).select(
            "order_id", "customer_id", "order_date", "order_month", inline("categories")
        )
        return shop

    @cached_property
    def customers(self) -> DataFrame:
        """One row per registered customer."""
        return deduplicate_by_key(self.source.read(CUSTOMERS), "customer_id")

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per product, with its raw category value."""
        return deduplicate_by_key(self.source.read(PRODUCTS), "product_id")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product, with a fallback label for blank categories."""
        return label_uncategorized(self.catalog)

    @cached_property
    def items(self) -> DataFrame:
        """All line item rows."""
        return self.source.read(ORDER_ITEMS)

    @cached_property
    def payments(self) -> DataFrame:
        """All payment rows."""
        return self.source.read(PAYMENTS)

    @cached_property
    def refunds(self) -> DataFrame:
        """All refund rows."""
        return self.source.read(REFUNDS)

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per order, valid or not, with its totals."""
        headers = self.source.read(ORDERS)
        return orders.order_ledger(headers, self.items, self.payments, self.refunds)

    @cached_property
    def categorized_ledger(self) -> DataFrame:
        """The ledger with each order's revenue broken down into ``categories``."""
        return self._ledger_with(orders.captured_per_order(self.payments))

    @cached_property
    def detailed_ledger(self) -> DataFrame:
        """The categorized ledger with each order's captures broken down into ``methods``."""
        return self._ledger_with(orders.methods_per_order(self.payments))

    @cached_property
    def valid_orders(self) -> DataFrame:
        """The ledger rows of paid orders that are not canceled, with or without items."""
        return self.ledger.filter(rules.is_valid())

    @cached_property
    def sales(self) -> DataFrame:
        """The ledger rows of valid orders with items."""
        return self.ledger.filter(rules.is_sale())

    @cached_property
    def sold_items(self) -> DataFrame:
        """The line items of valid orders, with their ``revenue``, customer and order date."""
        valid = self.valid_orders.select(
            "order_id", "customer_id", "order_date", "order_month"
        )
        return salted_lookup_join(self.items, valid, "order_id").withColumn(
            "revenue", line_revenue()
        )

    @cached_property
    def categorized_items(self) -> DataFrame:
        """The sold items that match a known product, with its ``category``."""
        return lookup_join(
            self.sold_items,
            self.products.select("product_id", "category"),
            "product_id",
        )

    @cached_property
    def sold_categories(self) -> DataFrame:
        """The ``revenue`` per valid order and ``category``, with the customer and order date."""
        valid = self.valid_orders.select(
            "order_id", "customer_id", "order_date", "order_month"
        )
        subtotals = orders.order_categories(self.items, self.products).filter(
            "category is not null"
        )
        return subtotals.join(valid.hint("merge"), "order_id")

    def _ledger_with(
        self, capture_totals: DataFrame, gather: bool = False
    ) -> DataFrame:
        item_totals = orders.categories_per_order(self.items, self.products, gather)
        refund_totals = orders.refunded_per_order(self.refunds)
        return orders.ledger_from_totals(
            self.source.read(ORDERS), item_totals, capture_totals, refund_totals
        )
