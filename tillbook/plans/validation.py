"""Reconcile staging metrics with the trusted marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillbook.functions.money import coalesce_zero, sum_amounts
from tillbook.marts.definitions import (
    CUSTOMER_SUMMARY,
    DAILY,
    FACTS,
    MARTS,
    MONTHLY,
    Mart,
)
from tillbook.operators.frames import union_all
from tillbook.quality.checks import enforce
from tillbook.sources.warehouse import Warehouse
from tillbook.staging import questions
from tillbook.staging.shop import Shop


def reconcile(shop: Shop, marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Run seven reconciliation checks, computing each side from its own staging view or mart.

    ``daily_net``, ``monthly_net``, ``fact_net`` and ``fact_rows`` fail only if a mart is stale or
    incorrect. The rest measure shortfalls from incomplete data: unregistered customers
    (``customer_net``), unknown products (``category_gross``) and first orders without items
    (``new_customers``).
    """
    net_revenue = F.sum("net_revenue")
    new_customers = F.sum("new_customers")
    net_checks = dict.fromkeys(
        ["daily_net", "monthly_net", "fact_net", "customer_net"], net_revenue
    )
    metric_dfs = [
        _aggregate_check_metrics(
            questions.net_revenue_by_month(shop.sales), "expected", **net_checks
        ),
        _aggregate_check_metrics(
            questions.new_customers_by_month(shop.valid_orders),
            "expected",
            new_customers=new_customers,
        ),
        _aggregate_check_metrics(
            questions.average_ticket(shop.sales),
            "expected",
            fact_rows=F.sum("total_valid_orders"),
            category_gross=F.sum("total_gross_revenue"),
        ),
        _aggregate_check_metrics(
            questions.gross_revenue_by_category(shop.sold_categories),
            "actual",
            category_gross=F.sum("gross_revenue"),
        ),
        _aggregate_check_metrics(marts[DAILY], "actual", daily_net=net_revenue),
        _aggregate_check_metrics(
            marts[MONTHLY],
            "actual",
            monthly_net=net_revenue,
            new_customers=new_customers,
        ),
        _aggregate_check_metrics(
            marts[FACTS], "actual", fact_net=net_revenue, fact_rows=count("*")
        ),
        _aggregate_check_metrics(
            marts[CUSTOMER_SUMMARY], "actual", customer_net=net_revenue
        ),
    ]
    difference = col("actual") - col("expected")
    checks = (
        union_all(metric_dfs)
        .groupBy("check_name")
        .agg(*sum_amounts("expected", "actual"))
    )
    return checks.withColumns({"difference": difference, "passed": difference == 0})


def validate_published(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Reconcile the published marts. Raises ``CheckFailed`` if any is stale or incorrect."""
    report = reconcile(
        shop, {mart: warehouse.table(mart.name).read() for mart in MARTS}
    )
    must_pass = col("check_name").isin(
        "daily_net", "monthly_net", "fact_net", "fact_rows"
    )
    return enforce(
        report, must_pass & ~col("passed"), "the marts disagree with staging"
    )


def _aggregate_check_metrics(
    rows: DataFrame, value_col: str, **checks: Column
) -> DataFrame:
    """Aggregate ``rows`` in a single pass and unpivot to one row per check."""
    metrics = rows.agg(
        *(coalesce_zero(metric).alias(name) for name, metric in checks.items())
    )
    return metrics.unpivot([], list(checks), "check_name", value_col)
