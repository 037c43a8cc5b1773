"""Query entry points that run the layer and report jobs on a directory of raw tables.

Output is published to the warehouse at ``target``, or to a temporary warehouse by default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.marts.definitions import MARTS
from tillbook.plans import reports, trusted_layer, validation
from tillbook.rules import REPORTING_DATE
from tillbook.sources.warehouse import Warehouse, open_tables
from tillbook.staging.shop import Shop


def build_trusted_layer(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Publish the four marts in a BI-optimized layout; return control totals read back from them."""
    source = open_tables(spark, data_dir)
    return trusted_layer.build_trusted_layer(source, Warehouse(spark, target), as_of)


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the marts and quantify discrepancies caused by incomplete data."""
    shop = Shop.in_folder(spark, data_dir).with_stored_ledger()
    return validation.reconcile(
        shop, {mart: mart.build(shop, REPORTING_DATE) for mart in MARTS}
    )


def business_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the business report tables; return their metrics with totals."""
    shop = Shop.in_folder(spark, data_dir)
    return reports.publish_business_report(shop, Warehouse(spark, target))


def quality_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all data-quality findings; return the count, severity and table per detector."""
    return reports.publish_findings(
        Shop.in_folder(spark, data_dir), Warehouse(spark, target)
    )
