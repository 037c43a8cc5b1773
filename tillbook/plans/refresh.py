"""Resumable full refresh of every layer from the CSV exports."""

import logging
from collections.abc import Iterable
from dataclasses import asdict
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.functions.money import sum_amounts
from tillbook.marts.definitions import MARTS, MONTHLY, Mart
from tillbook.operators.frames import create_small_dataframe
from tillbook.plans.raw_load import write_table_draft, publish_table, all_succeeded
from tillbook.plans.staging_layer import define_staging_views
from tillbook.plans.trusted_layer import build_trusted_layer, verify_marts
from tillbook.session import run_in_parallel
from tillbook.sources.exports import Export, find_exports
from tillbook.sources.schemas import RAW_TABLES, TableSpec
from tillbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SUMMARY_COLUMNS = (
    "order_month string, export_date date, total_orders bigint, gross_revenue decimal(38,2), "
    "total_refunds decimal(38,2), net_revenue decimal(38,2), total_customers bigint, "
    "avg_ticket decimal(38,2)"
)


def full_refresh(landing_dir: str, warehouse: Warehouse, as_of: date) -> Export | None:
    """Build the raw, staging and trusted layers from the latest complete, valid export.

    Returns that export, or ``None`` if there is none. No data from a rejected export is published,
    and the run fails unless the marts' net revenue reconciles with staging. Raw tables record their
    source export and marts record their source raw table versions, so a restart resumes from the
    first incomplete or changed layer.
    """
    for export in reversed(find_exports(warehouse.spark, landing_dir)):
        lineage = {"revision": export.revision}
        if not (
            _all_tables_have_metadata(warehouse, RAW_TABLES, lineage)
            or _load_raw_layer(export, warehouse)
        ):
            logger.warning(
                "export of %s is incomplete or has bad lines", export.export_date
            )
            continue
        define_staging_views(warehouse)
        staging_revenue = warehouse.spark.table("stg_q1_net_revenue_by_month")
        update_marts(
            warehouse,
            as_of,
            staging_revenue.agg(*sum_amounts("net_revenue")).first()[0],
        )
        return export
    return None


def update_marts(
    warehouse: Warehouse, as_of: date, expected_net: Decimal | None = None
) -> None:
    """Rebuild the marts unless they match the raw versions and ``as_of``; verify them either way."""
    lineage = {
        "raw_versions": [
            warehouse.table(spec.name).current().number for spec in RAW_TABLES
        ]
    }
    if not _all_tables_have_metadata(
        warehouse, MARTS, {**lineage, "as_of": str(as_of)}
    ):
        build_trusted_layer(warehouse, warehouse, as_of, expected_net, **lineage)
        return
    verify_marts(
        {mart: warehouse.table(mart.name).read() for mart in MARTS}, expected_net
    )
    for mart in MARTS:
        warehouse.register(mart.name)


def refresh_summary(warehouse: Warehouse, export: Export | None) -> DataFrame:
    """Return monthly KPIs after a refresh, or an empty DataFrame if ``export`` is ``None``."""
    empty_df = create_small_dataframe(warehouse.spark, [], _SUMMARY_COLUMNS)
    if export is None:
        return empty_df
    monthly_df = warehouse.table(MONTHLY.name).read()
    return monthly_df.withColumn("export_date", lit(export.export_date)).select(
        empty_df.columns
    )


def _all_tables_have_metadata(
    warehouse: Warehouse, tables: Iterable[TableSpec | Mart], metadata: dict[str, Any]
) -> bool:
    return all(
        metadata.items() <= warehouse.table(table.name).notes().items()
        for table in tables
    )


def _load_raw_layer(export: Export, warehouse: Warehouse) -> bool:
    """Replace all six raw tables or none; return ``True`` on success. Rejections are not retried."""
    rejection_log = warehouse.log("rejected_exports")
    if rejection_log.get(export.revision) or not all(
        export.paths(spec) for spec in RAW_TABLES
    ):
        return False
    results_and_drafts = run_in_parallel(
        warehouse.spark,
        lambda spec: write_table_draft(export, spec, warehouse),
        RAW_TABLES,
    )
    results, drafts = zip(*results_and_drafts, strict=True)
    if not all_succeeded(results):
        rejection_log.record(
            export.revision, {"tables": [asdict(result) for result in results]}
        )
        return False
    for spec, draft in zip(RAW_TABLES, drafts, strict=True):
        publish_table(draft, spec, export)
    return True
