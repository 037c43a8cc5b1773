"""The name, grain, inputs and storage layout of each trusted mart."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillbook.marts.customers import customer_summary
from tillbook.marts.facts import fact_orders, with_derived_columns
from tillbook.marts.revenue import daily_revenue, monthly_revenue
from tillbook.staging.shop import Shop


@dataclass(frozen=True)
class Mart:
    """A mart with one row per ``grain`` value. ``build`` takes the shop and the as-of date.

    If ``by_day`` is set, the table is partitioned by order date and sorted by ``cluster_by``.
    ``derive`` recomputes derived columns so they can be left out of the shuffle on write.
    """

    name: str
    description: str
    grain: str
    build: Callable[[Shop, date], DataFrame]
    by_day: bool = False
    cluster_by: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] = lambda df: df


DAILY = Mart(
    "trusted_daily_revenue",
    "One row per day with a sale.",
    "order_date",
    lambda shop, _: daily_revenue(shop.valid_orders),
    by_day=True,
)
MONTHLY = Mart(
    "trusted_monthly_revenue",
    "One row per month with a sale.",
    "order_month",
    lambda shop, _: monthly_revenue(shop.categorized_ledger),
)
CUSTOMER_SUMMARY = Mart(
    "trusted_customer_orders_summary",
    "One row per registered customer.",
    "customer_id",
    lambda shop, as_of: customer_summary(
        shop.customers, shop.detailed_ledger, as_of, is_stored=shop.has_stored_ledger
    ),
)
FACTS = Mart(
    "trusted_fact_orders",
    "One row per sale, with all its dimensions.",
    "order_id",
    lambda shop, _: fact_orders(
        shop.valid_orders,
        shop.customers,
        shop.items,
        shop.products,
        shop.payments,
        is_stored=shop.has_stored_ledger,
    ),
    by_day=True,
    cluster_by=("order_month", "country"),
    derive=with_derived_columns,
)

MARTS = (DAILY, MONTHLY, CUSTOMER_SUMMARY, FACTS)
