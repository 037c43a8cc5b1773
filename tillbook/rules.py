"""Business rules and constants shared by all jobs.

* A *valid order* has a captured payment and a status that is neither null nor canceled.
* A *sale* is a valid order with at least one item row.
* Statuses must match exactly, so ``Canceled`` does not count as canceled. The status check in
  :mod:`tillbook.quality.checks` reports such variants.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

# Order statuses, as the shop exports them.
CANCELED = "canceled"
DELIVERED = "delivered"

# Payment statuses, as the shop exports them.
CAPTURED = "captured"
AUTHORIZED = "authorized"
FAILED = "failed"
REFUNDED = "refunded"

# Report label for products without a category.
UNCATEGORIZED = "Sem Categoria"

# Default as-of date for the built-in queries, fixed to keep results reproducible.
REPORTING_DATE = date(2026, 5, 1)


def is_capture() -> Column:
    """Return whether a payment is captured."""
    return col("payment_status") == CAPTURED


def is_canceled() -> Column:
    """Return whether an order is canceled, or null if its status is null."""
    return col("status") == CANCELED


def is_valid() -> Column:
    """Return whether an order ledger row is a valid order."""
    return col("has_capture") & col("status").isNotNull() & ~is_canceled()


def is_sale() -> Column:
    """Return whether an order ledger row counts as revenue."""
    return is_valid() & col("has_items")
