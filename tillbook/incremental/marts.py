"""Incrementally maintained marts that match a full rebuild but recompute only affected rows.

The marts share a persisted order ledger. For each load, the changed orders are first upserted into
the ledger, then each mart recomputes the days, customers or months found in the before and after
images. The change log is also persisted so that marts refreshed later can catch up. If a load
arrives late, or grows or changes after it was applied, the ledger and marts are rebuilt from the
full export.
"""

import logging
from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    date_sub,
    lit,
    when,
)

from tillbook import rules
from tillbook.functions.dates import is_in_dates
from tillbook.functions.money import sum_amounts
from tillbook.incremental.changes import (
    AFTER,
    is_current_as_of_load,
    compute_ledger_changes,
    order_versions,
)
from tillbook.incremental.loads import (
    Receipts,
    can_go_on,
    distinct_periods,
    held_receipts,
    receipts,
    up_to,
)
from tillbook.marts.customers import customer_totals
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join, filter_by_keys
from tillbook.session import materialize
from tillbook.sources.inputs import TableSource
from tillbook.sources.schemas import CUSTOMERS, INCREMENTAL_LOADS
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse
from tillbook.staging.orders import REVENUE_COLUMNS, first_purchases
from tillbook.staging.shop import Shop

logger = logging.getLogger(__name__)

LEDGER_TABLE = "current_order_ledger"
CHANGES_TABLE = "order_ledger_changes"


class IncrementalMart(Protocol):
    """A persisted mart. Each build or restatement commits once and records ``load_receipts``."""

    name: str

    def build(self, table: Table, ledger: DataFrame, load_receipts: Receipts) -> None:
        """Build the mart from the full ledger."""

    def own_changes(self, ledger: DataFrame, changes: DataFrame) -> DataFrame:
        """Derive this mart's changes per ``load_date`` from its pending ledger changes.

        Some may already be applied to the ledger. Work shared by all loads belongs here.
        """
        return changes

    def restate(
        self,
        table: Table,
        ledger: DataFrame,
        changes: DataFrame,
        load_receipts: Receipts,
    ) -> None:
        """Apply this mart's ``changes`` for one load that is already applied to the ledger."""


def refresh_marts(
    source: TableSource, warehouse: Warehouse, marts: Sequence[IncrementalMart]
) -> None:
    """Rebuild tables that are missing or depend on a changed load, then apply pending loads."""
    source_receipts = receipts(source.read(spec) for spec in INCREMENTAL_LOADS.values())
    ledger = warehouse.table(LEDGER_TABLE)
    change_log = warehouse.table(CHANGES_TABLE)
    if not can_go_on(ledger, source_receipts):
        if ledger.exists():
            logger.warning(
                "loads have changed since they were applied; starting from the export"
            )
        initial_ledger = Shop(source).ledger.sortWithinPartitions("order_date")
        ledger.upsert(initial_ledger, "order_id", afresh=True)
    tables = {mart: warehouse.table(mart.name) for mart in marts}
    for mart, table in tables.items():
        is_ahead_of_ledger = len(held_receipts(table)) > len(held_receipts(ledger))
        if is_ahead_of_ledger or not can_go_on(table, source_receipts):
            mart.build(table, ledger.read(), held_receipts(ledger))

    if new_load_dates := [
        date.fromisoformat(load)
        for load in source_receipts
        if load not in held_receipts(ledger)
    ]:
        change_log.replace_partitions(
            compute_ledger_changes(source, ledger.read(), new_load_dates),
            "load_date",
            new_load_dates,
        )
    pending_changes = {}
    for mart, table in tables.items():
        if pending_loads := [
            load for load in source_receipts if load not in held_receipts(table)
        ]:
            changes = change_log.read().filter(
                is_in_dates("load_date", map(date.fromisoformat, pending_loads))
            )
            pending_changes[mart] = mart.own_changes(ledger.read(), changes)
    for load in source_receipts:
        if load not in held_receipts(ledger):
            new_rows = (
                _filter_by_load(change_log.read(), load)
                .filter(col("sign") == AFTER)
                .drop("sign")
            )
            ledger.upsert(new_rows, "order_id", receipts=up_to(source_receipts, load))
        for mart, table in tables.items():
            if load not in held_receipts(table):
                changes = _filter_by_load(pending_changes[mart], load)
                mart.restate(
                    table, ledger.read(), changes, up_to(source_receipts, load)
                )


def _filter_by_load(changes: DataFrame, load_date: str) -> DataFrame:
    return changes.filter(col("load_date") == load_date).drop("load_date")


def _filter_affected_customers(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter to customers associated with a changed order, before or after the change."""
    return filter_by_keys(df, changes, "customer_id")


class DailyRevenue(IncrementalMart):
    """One row per day with a sale."""

    name = "current_daily_revenue"

    def build(self, table: Table, ledger: DataFrame, load_receipts: Receipts) -> None:
        """Write all days."""
        table.replace(self._days(ledger), receipts=load_receipts)

    def restate(
        self,
        table: Table,
        ledger: DataFrame,
        changes: DataFrame,
        load_receipts: Receipts,
    ) -> None:
        """Recompute the days with changed sales. The filter is pushed down to the ledger scan."""
        affected_dates = distinct_periods(
            [changes.filter(rules.is_sale())], "order_date"
        )
        is_affected = is_in_dates("order_date", affected_dates)
        restated = self._days(ledger.filter(is_affected))
        table.replace(
            table.read().filter(~is_affected).unionByName(restated),
            receipts=load_receipts,
        )

    @staticmethod
    def _days(ledger: DataFrame) -> DataFrame:
        return (
            ledger.filter(rules.is_sale())
            .groupBy("order_date")
            .agg(
                count("*").alias("total_orders"),
                F.sum("total_items").alias("total_items_sold"),
                count_distinct("customer_id").alias("total_customers"),
                *sum_amounts(*REVENUE_COLUMNS),
            )
        )


class CustomerSummary(IncrementalMart):
    """One row per customer in the customers table of ``source``."""

    name = "current_customer_summary"

    def __init__(self, source: TableSource):
        self._register = source.read(CUSTOMERS).select("customer_id")

    def build(self, table: Table, ledger: DataFrame, load_receipts: Receipts) -> None:
        """Write all registered customers."""
        table.upsert(
            self._rows(self._register, ledger),
            "customer_id",
            afresh=True,
            receipts=load_receipts,
        )

    def restate(
        self,
        table: Table,
        ledger: DataFrame,
        changes: DataFrame,
        load_receipts: Receipts,
    ) -> None:
        """Recompute totals for the current and previous customers of the changed orders."""
        totals = self._rows(
            _filter_affected_customers(self._register, changes),
            _filter_affected_customers(ledger, changes),
        )
        table.upsert(totals, "customer_id", receipts=load_receipts)

    def follow_register(self, warehouse: Warehouse) -> None:
        """Insert rows for new customers, or rebuild if any were deleted from the source."""
        table = warehouse.table(self.name)
        ledger = warehouse.table(LEDGER_TABLE).read()
        tagged_dfs = [
            df.select("customer_id", lit(is_new).alias("is_new"))
            for df, is_new in ((self._register, True), (table.read(), False))
        ]
        by_customer = union_all(tagged_dfs).groupBy("customer_id")
        membership = by_customer.agg(
            bool_and("is_new").alias("is_new"), bool_or("is_new").alias("stays")
        )
        customer_changes = materialize(membership.filter("is_new or not stays"))
        if not customer_changes.filter("not stays").isEmpty():
            self.build(table, ledger, held_receipts(table))
        elif not customer_changes.isEmpty():
            self.restate(table, ledger, customer_changes, held_receipts(table))

    @staticmethod
    def _rows(customers: DataFrame, ledger: DataFrame) -> DataFrame:
        return customer_totals(customers.distinct(), ledger).drop(
            "gross_revenue", "total_refunds"
        )


class OrderFacts(IncrementalMart):
    """One row per sale, partitioned by month."""

    name = "current_fact_orders"

    def build(self, table: Table, ledger: DataFrame, load_receipts: Receipts) -> None:
        """Write all monthly partitions."""
        first_order_dates = first_purchases(ledger.filter(rules.is_valid()))
        facts = self._facts(
            lookup_join(ledger, first_order_dates, "customer_id", how="left")
        )
        table.replace(
            facts.hint("rebalance", "order_month"),
            "order_month",
            receipts=load_receipts,
        )

    def own_changes(self, ledger: DataFrame, changes: DataFrame) -> DataFrame:
        """Compute the fact rows that each load deletes and inserts, for all loads at once.

        If a load changes a customer's first purchase date, their sales on both the old and the new
        date are re-emitted.
        """
        is_valid = rules.is_valid()
        load_date = col("load_date")
        is_current_before = is_current_as_of_load(date_sub(load_date, 1))
        is_current_after = is_current_as_of_load(load_date)
        versions = materialize(order_versions(changes).filter(is_valid))

        def get_valid_orders(customers: DataFrame) -> DataFrame:
            customer_orders = _filter_affected_customers(
                ledger.filter(is_valid), customers
            )
            unchanged = customer_orders.join(
                versions.select("order_id"), "order_id", "left_anti"
            )
            return union_all([unchanged, versions])

        customer_loads = changes.filter(is_valid).select("customer_id", load_date)
        # Pre-aggregate so a high-volume customer has only a few rows to join to each of its loads.
        by_validity_range = get_valid_orders(customer_loads).groupBy(
            "customer_id", "loaded_on", "replaced_on"
        )
        first_order_dates = materialize(
            lookup_join(
                by_validity_range.agg(F.min("order_date").alias("day")),
                customer_loads.distinct(),
                "customer_id",
            )
            .groupBy("customer_id", load_date)
            .agg(
                F.min(when(is_current_before, col("day"))).alias("former_first_date"),
                F.min(when(is_current_after, col("day"))).alias("first_order_date"),
            )
        )
        first_date_changes = first_order_dates.filter(
            "former_first_date != first_order_date"
        )
        orders_to_reflag = (
            lookup_join(
                get_valid_orders(first_date_changes), first_date_changes, "customer_id"
            )
            .filter(is_current_before & is_current_after)
            .filter("order_date in (former_first_date, first_order_date)")
            .withColumn("sign", lit(AFTER))
        )
        orders = changes.unionByName(orders_to_reflag.select(changes.columns))
        enriched_orders = lookup_join(
            orders, first_order_dates, "customer_id", "load_date", how="left"
        )
        facts = self._facts(enriched_orders, "load_date", "sign").hint(
            "rebalance", load_date, "order_month"
        )
        return materialize(facts.sortWithinPartitions(load_date))

    def restate(
        self,
        table: Table,
        ledger: DataFrame,
        changes: DataFrame,
        load_receipts: Receipts,
    ) -> None:
        """Overwrite the monthly partitions affected by changed sales or first purchase dates."""
        months = distinct_periods([changes], "order_month")
        existing_facts = table.read().filter(col("order_month").isin(months))
        new_facts = changes.filter(col("sign") == AFTER).drop("sign")
        merged_facts = existing_facts.join(
            changes.select("order_id"), "order_id", "left_anti"
        ).unionByName(new_facts)
        table.replace_partitions(
            merged_facts, "order_month", months, receipts=load_receipts
        )

    @staticmethod
    def _facts(orders: DataFrame, *extra_columns: str) -> DataFrame:
        """Select sales facts from ledger rows enriched with the customer's ``first_order_date``."""
        return orders.filter(rules.is_sale()).select(
            "order_id",
            "customer_id",
            "order_date",
            "order_month",
            col("status").alias("order_status"),
            col("order_date")
            .eqNullSafe(col("first_order_date"))
            .alias("is_new_customer"),
            *REVENUE_COLUMNS,
            "total_captured",
            *extra_columns,
        )
