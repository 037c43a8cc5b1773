"""Finance data quality checks and corrections for payments and refunds.

*Duplicate captures* have the same order, amount, date and payment method, all non-null.
They are treated as double charges, whereas instalments differ at least by date.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillbook import rules
from tillbook.functions.money import coalesce_zero, total, sum_amounts
from tillbook.operators.dedup import deduplicate_by_key
from tillbook.operators.frames import union_all
from tillbook.operators.joins import salted_lookup_join

DUPLICATE_CAPTURE_KEY = ("order_id", "amount", "payment_date", "payment_method")


def _is_dedup_candidate() -> Column:
    not_null = (
        col(name).isNotNull() for name in (*DUPLICATE_CAPTURE_KEY, "payment_status")
    )
    return reduce(and_, not_null) & rules.is_capture()


def classify_multi_capture_orders(payments: DataFrame) -> DataFrame:
    """Classify orders with multiple captures as instalments or suspected duplicates."""
    row_count = col("count")
    duplicate_count = when(_is_dedup_candidate(), row_count - 1).otherwise(0)
    verdict = when(col("surplus_count") > 0, "suspected_duplicate").otherwise(
        "instalments"
    )
    return (
        payments.filter(rules.is_capture())
        .groupBy(*DUPLICATE_CAPTURE_KEY, "payment_status")
        .count()
        .groupBy("order_id")
        .agg(
            F.sum(row_count).alias("capture_count"),
            total(row_count * col("amount")).alias("total_captured"),
            F.sum(duplicate_count).alias("surplus_count"),
            coalesce_zero(F.sum(duplicate_count * col("amount"))).alias(
                "surplus_amount"
            ),
        )
        .filter(col("capture_count") > 1)
        .withColumn("verdict", verdict)
    )


def deduplicate_captures(payments: DataFrame) -> DataFrame:
    """Deduplicate captures, keeping the lowest ``payment_id`` and adding ``removed_count``."""
    deduplicated = (
        payments.filter(_is_dedup_candidate())
        .groupBy(*DUPLICATE_CAPTURE_KEY, "payment_status")
        .agg(
            F.min("payment_id").alias("payment_id"),
            (count("*") - 1).alias("removed_count"),
        )
    )
    non_candidates = payments.filter(~_is_dedup_candidate()).withColumn(
        "removed_count", lit(0)
    )
    return non_candidates.unionByName(deduplicated)


def removed_duplicate_captures(
    payments: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return rows dropped by :func:`deduplicate_captures`, with counts and the retained ID."""
    retained = deduplicated.filter("removed_count > 0").select(
        *DUPLICATE_CAPTURE_KEY, col("payment_id").alias("kept_payment_id")
    )
    is_retained = col("payment_id") == col("kept_payment_id")
    return (
        salted_lookup_join(
            payments.filter(_is_dedup_candidate()), retained, *DUPLICATE_CAPTURE_KEY
        )
        .groupBy(*payments.columns, "kept_payment_id")
        .agg((count("*") - is_retained.cast("long")).alias("removed_copies"))
        .filter("removed_copies > 0")
    )


def mark_refunded(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set the status to ``refunded`` for captures of canceled, fully refunded orders."""
    refunds = col("total_refunds")
    refunded_orders = ledger.filter(
        rules.is_canceled()
        & (refunds > 0)
        & (refunds >= coalesce_zero("total_captured"))
    ).select("order_id", lit(True).alias("is_paid_back"))
    should_update = coalesce(col("is_paid_back") & rules.is_capture(), lit(False))
    status = when(col("was_updated"), rules.REFUNDED).otherwise(col("payment_status"))
    return (
        salted_lookup_join(payments, refunded_orders, "order_id", how="left")
        .select(*payments.columns, should_update.alias("was_updated"))
        .withColumn("payment_status", status)
    )


def capture_mismatches(sales: DataFrame) -> DataFrame:
    """Return sales whose captured amount is null or differs from their gross revenue."""
    difference = col("total_captured") - col("gross_revenue")
    finding = when(difference > 0, "overpaid").when(difference < 0, "underpaid")
    return sales.filter(~difference.eqNullSafe(0)).select(
        "order_id",
        "customer_id",
        "order_date",
        "gross_revenue",
        "total_captured",
        difference.alias("difference"),
        finding.otherwise("amount_missing").alias("finding"),
    )


def refunds_by_order_status(refunds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate refunds by reason and order group: canceled, delivered, other or unmatched."""
    status = col("status")
    order_group = when(status.isin(rules.CANCELED, rules.DELIVERED), status).otherwise(
        "other"
    )
    order_groups = ledger.select("order_id", order_group.alias("order_group"))
    return (
        salted_lookup_join(refunds, order_groups, "order_id", how="left")
        .fillna({"order_group": "no_order"})
        .groupBy("order_group", "reason")
        .agg(
            count("*").alias("refund_count"),
            count_distinct("order_id").alias("order_count"),
            coalesce_zero(F.sum("amount")).alias("refund_amount"),
        )
    )


def refund_audit(
    orders: DataFrame, payments: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Return canceled orders with a refund due and over-refunded orders, including unknown IDs."""
    captures = payments.filter(rules.is_capture()).selectExpr(
        "order_id", "amount AS total_captured"
    )
    amounts = union_all(
        [captures, refunds.selectExpr("order_id", "amount AS total_refunded")]
    )
    balance = col("total_captured") - col("total_refunded")
    finding = when(rules.is_canceled() & (balance > 0), "refund_due").when(
        (col("total_refunded") > 0) & (balance < 0), "over_refunded"
    )
    return (
        amounts.groupBy("order_id")
        .agg(*sum_amounts("total_captured", "total_refunded"))
        .join(deduplicate_by_key(orders, "order_id").hint("merge"), "order_id", "left")
        .filter(finding.isNotNull())
        .select(
            "order_id",
            "customer_id",
            col("status").alias("order_status"),
            "canceled_at",
            "total_captured",
            "total_refunded",
            balance.alias("balance"),
            finding.alias("finding"),
        )
    )
