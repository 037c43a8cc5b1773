"""Publish the business report and the data-quality findings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillbook.operators.frames import TOTAL_LABEL, union_all, with_total_row
from tillbook.quality.detectors import DETECTORS, Detector
from tillbook.session import run_in_parallel
from tillbook.sources.warehouse import Warehouse
from tillbook.staging import questions
from tillbook.staging.shop import Shop


def publish_findings(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Publish each detector's findings as ``dq_<detector>``; return a summary of those tables."""

    def run_and_publish(detector: Detector) -> tuple[Detector, DataFrame]:
        return detector, warehouse.publish(
            f"dq_{detector.name}", detector.findings(shop)
        )

    return _quality_summary(run_in_parallel(shop.spark, run_and_publish, DETECTORS))


def publish_business_report(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Publish the five report tables; return the key metrics from the first four."""
    shop = shop.with_stored_ledger()
    reports = {
        "report_net_revenue": questions.net_revenue_by_month(shop.sales),
        "report_new_customers": questions.new_customers_by_month(shop.valid_orders),
        "report_category_revenue": questions.gross_revenue_by_category(
            shop.sold_categories
        ),
        "report_average_ticket": questions.average_ticket(shop.sales),
        "report_data_quality": _quality_summary(
            (detector, detector.findings(shop)) for detector in DETECTORS
        ),
    }
    net_revenue, new_customers, category_revenue, avg_ticket, _ = run_in_parallel(
        shop.spark, lambda name: warehouse.publish(name, reports[name]), reports
    )
    summaries = [
        _with_total(net_revenue, "order_month", "net_revenue"),
        _with_total(new_customers, "order_month", "new_customers"),
        _with_total(category_revenue, "category", "gross_revenue"),
        avg_ticket.withColumns(
            {
                "is_total": lit(True),
                "label": lit(TOTAL_LABEL),
                "value": col("avg_ticket"),
            }
        ),
    ]
    return union_all(
        df.select(lit(question_number).alias("question"), "is_total", "label", "value")
        for question_number, df in enumerate(summaries, start=1)
    )


def _with_total(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    return with_total_row(
        df.select(label_col, value_col).toDF("label", "value"), "label", "value"
    )


def _quality_summary(findings: Iterable[tuple[Detector, DataFrame]]) -> DataFrame:
    return union_all(
        df.agg(
            lit(detector.name).alias("detector"),
            lit(detector.severity).alias("severity"),
            lit(detector.inputs[0].name).alias("table_name"),
            count("*").alias("findings"),
        )
        for detector, df in findings
    )
