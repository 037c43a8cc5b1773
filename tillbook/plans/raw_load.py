"""Load CSV exports into the raw tables in strict mode: any malformed line fails its table."""

import logging
from collections.abc import Iterable
from dataclasses import asdict, astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct, when

from tillbook.operators.frames import create_small_dataframe, union_all
from tillbook.sources.csv_format import is_malformed, parse_lines
from tillbook.sources.exports import Export, find_exports, read_lines
from tillbook.sources.schemas import RAW_TABLES, TableSpec
from tillbook.sources.tables import Draft
from tillbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

_REPORT_COLUMNS = (
    "export_date date, step int, table_name string, status string, file_count bigint, "
    "rows_loaded bigint, bad_lines bigint, error_file string, error_line bigint"
)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one table. The last three fields are set only on failure."""

    table_name: str
    status: str
    file_count: int
    rows_loaded: int = 0
    bad_lines: int | None = None
    error_file: str | None = None
    error_line: int | None = None


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create the six raw tables, empty and with their schemas and descriptions, if missing."""
    for spec in RAW_TABLES:
        warehouse.table(spec.name).create(spec.schema, description=spec.description)


def write_table_draft(
    export: Export, spec: TableSpec, warehouse: Warehouse
) -> tuple[LoadResult, Draft | None]:
    """Parse, validate and write a table's files in one pass. The draft is ``None`` on failure."""
    paths = export.paths(spec)
    if not paths:
        return LoadResult(spec.name, FAILED, 0, bad_lines=0), None

    observation = Observation()
    first_error = F.min(when(is_malformed(), struct("file_name", "line_no")))
    parsed = parse_lines(read_lines(warehouse.spark, paths), spec).observe(
        observation,
        count("*").alias("lines"),
        count_if(is_malformed()).alias("bad_lines"),
        first_error["file_name"].alias("error_file"),
        first_error["line_no"].alias("error_line"),
    )
    draft = warehouse.table(spec.name).draft(parsed.select(*spec.columns))
    metrics = observation.get
    line_count = metrics.pop("lines")
    if metrics["bad_lines"]:
        return LoadResult(spec.name, FAILED, len(paths), **metrics), None
    return LoadResult(spec.name, LOADED, len(paths), line_count), draft


def publish_table(draft: Draft, spec: TableSpec, export: Export) -> None:
    """Replace a raw table with ``draft`` and record the source export in its metadata."""
    draft.publish(
        description=spec.description,
        export_date=export.export_date,
        revision=export.revision,
    )


def loaded_export_date(warehouse: Warehouse, spec: TableSpec) -> date | None:
    """Return the date of a raw table's source export, or ``None`` if it was never loaded."""
    iso_date = warehouse.table(spec.name).notes().get("export_date")
    return date.fromisoformat(iso_date) if iso_date else None


def load_export(export: Export, warehouse: Warehouse) -> list[LoadResult]:
    """Replace the raw tables sequentially, stopping at the first failure.

    Each result is logged, so a rerun on the same files resumes where it left off. Correcting the
    files starts a new log. An export never overwrites a table loaded from a newer export.
    """
    create_raw_tables(warehouse)
    run_log = warehouse.log(f"raw_load/{export.revision}")
    results = []
    for spec in RAW_TABLES:
        if logged_result := run_log.get(spec.name):
            results.append(LoadResult(**logged_result))
            continue
        if all_succeeded(results):
            result, draft = write_table_draft(export, spec, warehouse)
            if draft and export.export_date >= (
                loaded_export_date(warehouse, spec) or date.min
            ):
                publish_table(draft, spec, export)
        else:
            result = LoadResult(spec.name, SKIPPED, len(export.paths(spec)))
        run_log.record(spec.name, asdict(result))
        level = logging.WARNING if result.status == FAILED else logging.INFO
        logger.log(level, "export of %s: %s", export.export_date, result)
        results.append(result)
    return results


def all_succeeded(results: Iterable[LoadResult]) -> bool:
    """Return whether every table in ``results`` loaded successfully."""
    return all(result.status == LOADED for result in results)


def load_landing(
    landing_dir: str, warehouse: Warehouse
) -> dict[date, list[LoadResult]]:
    """Load all exports in ``landing_dir``, oldest first. A failure does not block later exports."""
    exports = find_exports(warehouse.spark, landing_dir)
    create_raw_tables(warehouse)
    return {export.export_date: load_export(export, warehouse) for export in exports}


def build_run_report(
    spark: SparkSession, results_by_date: dict[date, list[LoadResult]]
) -> DataFrame:
    """Build a load report with one row per export and step."""
    rows = [
        (export_date, step, *astuple(result))
        for export_date, results in results_by_date.items()
        for step, result in enumerate(results, start=1)
    ]
    return create_small_dataframe(spark, rows, _REPORT_COLUMNS)


def union_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Union all raw tables, tagging each row with its table name and export date."""
    return union_all(
        warehouse.read(spec).select(
            lit(spec.name).alias("table_name"),
            lit(loaded_export_date(warehouse, spec)).cast("date").alias("export_date"),
            "*",
        )
        for spec in RAW_TABLES
    )
