"""Write, verify and publish the four trusted marts."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from tillbook.functions.money import sum_amounts
from tillbook.marts.definitions import CUSTOMER_SUMMARY, MARTS, Mart
from tillbook.marts.facts import ledger_with_dimensions
from tillbook.operators.frames import union_all
from tillbook.quality.checks import enforce
from tillbook.session import run_in_parallel, shuffle_partitions, small_tasks
from tillbook.sources.inputs import TableSource
from tillbook.sources.tables import Draft
from tillbook.sources.warehouse import Warehouse
from tillbook.staging.orders import REVENUE_COLUMNS
from tillbook.staging.shop import Shop

PARTITION_COLUMN = "order_date"
ROWS_PER_FILE = 5_000_000


def build_trusted_layer(
    source: TableSource,
    warehouse: Warehouse,
    as_of: date,
    expected_net: Decimal | None = None,
    **notes: Any,
) -> DataFrame:
    """Publish all four marts in one pass over the raw tables. See :func:`publish_marts`."""
    return publish_marts(Shop(source), warehouse, MARTS, as_of, expected_net, **notes)


def publish_marts(
    shop: Shop,
    warehouse: Warehouse,
    marts: Sequence[Mart],
    as_of: date,
    expected_net: Decimal | None = None,
    **notes: Any,
) -> DataFrame:
    """Publish the marts using write-audit-publish; return their control totals.

    Raises ``CheckFailed`` if a mart violates its grain or its net revenue differs from
    ``expected_net``. In that case, readers still see the previous version of every mart.
    """

    def write_draft(mart: Mart) -> Draft:
        df = _repartition_for_write(mart, mart.build(shop, as_of), shop)
        return warehouse.table(mart.name).draft(
            df, partition_by=PARTITION_COLUMN if mart.by_day else None
        )

    with small_tasks(shop.ledger):
        if len(marts) > 1 or any(
            mart.by_day and mart.grain != PARTITION_COLUMN for mart in marts
        ):
            shop = shop.with_stored_ledger(ledger_with_dimensions(shop))
        drafts = dict(
            zip(marts, run_in_parallel(shop.spark, write_draft, marts), strict=True)
        )
        report = verify_marts(
            {mart: draft.rows for mart, draft in drafts.items()}, expected_net
        )
    for mart, draft in drafts.items():
        draft.publish(description=mart.description, as_of=as_of, **notes)
        warehouse.show_in_session(mart.name)
    return report


def verify_marts(
    marts: Mapping[Mart, DataFrame], expected_net: Decimal | None
) -> DataFrame:
    """Return the marts' control totals. Raises ``CheckFailed`` on a grain or net revenue mismatch."""
    is_invalid = col("row_count") != col("distinct_keys")
    if expected_net is not None:
        covers_all_sales = col("mart_name") != CUSTOMER_SUMMARY.name
        is_invalid |= covers_all_sales & (col("net_revenue") != expected_net)
    control_totals = union_all(_control_totals(mart, df) for mart, df in marts.items())
    report = enforce(
        control_totals, is_invalid, "marts have the wrong grain or net revenue"
    )
    return report.drop("distinct_keys")


def _control_totals(mart: Mart, df: DataFrame) -> DataFrame:
    # Count distinct keys separately to avoid shuffling partial sums with every key.
    distinct_keys = df.agg(count_distinct(mart.grain)).scalar()
    return df.agg(count("*").alias("row_count"), *sum_amounts(*REVENUE_COLUMNS)).select(
        lit(mart.name).alias("mart_name"),
        "row_count",
        distinct_keys.alias("distinct_keys"),
        *REVENUE_COLUMNS,
    )


def _repartition_for_write(mart: Mart, rows: DataFrame, shop: Shop) -> DataFrame:
    """Repartition ``rows`` to write one sorted file per day, or several for high-volume days."""
    if not mart.by_day:
        return rows
    num_partitions = shuffle_partitions(rows.sparkSession)
    if mart.grain == PARTITION_COLUMN:
        return rows.repartition(num_partitions, PARTITION_COLUMN)
    # Safe to broadcast: one row per calendar day, regardless of data volume.
    files_per_day = shop.sales.groupBy(PARTITION_COLUMN).agg(
        ceil(count("*") / ROWS_PER_FILE).alias("files")
    )
    return (
        rows.join(broadcast(files_per_day), PARTITION_COLUMN, "left")
        .repartition(
            num_partitions, PARTITION_COLUMN, pmod(xxhash64(mart.grain), "files")
        )
        .transform(mart.derive)
        .sortWithinPartitions(PARTITION_COLUMN, *mart.cluster_by)
        .select(rows.columns)
    )
