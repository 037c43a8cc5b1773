"""Derive inserts, updates and deletes from successive full exports, and apply them.

Valid rows replace the stored rows with the same id. An id missing from an export is deleted only
if the export includes the table and it has no malformed lines, which might contain that id.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillbook.functions.aggregates import sum_counts
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join, repeat_rows, salted_lookup_join
from tillbook.plans.raw_load import create_raw_tables, loaded_export_date
from tillbook.session import run_in_parallel, materialize
from tillbook.sources.csv_format import is_malformed, parse_lines, quarantine_rows
from tillbook.sources.exports import Export, read_lines
from tillbook.sources.schemas import RAW_TABLES, TableSpec
from tillbook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_ROW_COUNT_COLUMNS = ("rows_before", "rows_after")
_CHANGE_SCHEMA = (
    "copies bigint, change_type string, rows_before bigint, rows_after bigint, "
    "changed_columns array<string>, export_date date"
)


def feed_table_name(spec: TableSpec) -> str:
    """Return the name of the change feed table, which stores new rows and ``copies`` per export."""
    return f"changes_{spec.entity}"


def apply_exports(exports: Sequence[Export], warehouse: Warehouse) -> DataFrame:
    """Apply the exports newer than each raw table's last load; return all changes by id."""
    create_raw_tables(warehouse)
    change_fields = StructType.fromDDL(_CHANGE_SCHEMA).fields

    def apply_pending_exports(spec: TableSpec) -> DataFrame:
        feed_table = warehouse.table(feed_table_name(spec))
        feed_table.create(StructType(spec.schema.fields + change_fields))
        for export in sorted(exports, key=lambda export: export.export_date):
            if export.export_date <= (loaded_export_date(warehouse, spec) or date.min):
                logger.info(
                    "%s is already past the export of %s", spec.name, export.export_date
                )
            elif export.paths(spec):
                _apply_export(export, spec, warehouse)
        table_name = lit(spec.name)
        record_id = col(spec.id_column)
        changes = feed_table.read().withColumns(
            {"table_name": table_name, "record_id": record_id}
        )
        return changes.select(
            "export_date",
            "table_name",
            "record_id",
            "change_type",
            *_ROW_COUNT_COLUMNS,
            "changed_columns",
        ).distinct()

    return union_all(
        run_in_parallel(warehouse.spark, apply_pending_exports, RAW_TABLES)
    )


def _apply_export(export: Export, spec: TableSpec, warehouse: Warehouse) -> None:
    """Write the quarantined rows and change feed idempotently, then update the raw table."""
    export_date = export.export_date
    key = spec.id_column
    table = warehouse.table(spec.name)
    parsed = materialize(
        parse_lines(read_lines(warehouse.spark, export.paths(spec)), spec)
    )
    is_complete = parsed.filter(is_malformed()).isEmpty()
    if not is_complete:
        quarantine_table = warehouse.table(f"quarantined_{spec.entity}")
        quarantine_table.replace_partitions(
            quarantine_rows(parsed, spec), "export_date", [export_date]
        )

    changes = diff_rows_by_key(
        table.read(), parsed.filter(~is_malformed()).select(*spec.columns), key
    )
    changes = changes.filter(lit(is_complete) | (col("rows_after") > 0))
    feed_table = warehouse.table(feed_table_name(spec))
    feed_table.replace_partitions(
        changes.withColumn("export_date", lit(export_date)),
        "export_date",
        [export_date],
    )

    changes = feed_table.read().filter(col("export_date") == export_date)
    upserts = repeat_rows(changes.filter("copies > 0"), "copies").select(*spec.columns)
    # An upsert cannot delete an id, so deletions require rewriting all remaining rows.
    has_deletions = not changes.filter("rows_after = 0").isEmpty()
    if has_deletions:
        changed_ids = changes.select(key).distinct()
        upserts = upserts.unionByName(
            lookup_join(table.read(), changed_ids, key, how="left_anti")
        )
    table.upsert(
        upserts,
        key,
        afresh=has_deletions,
        description=spec.description,
        export_date=export_date,
    )


def diff_rows_by_key(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each changed id's distinct new rows, with their ``copies`` and a change summary.

    A deleted id has one row of nulls. For an updated id, ``changed_columns`` lists the columns
    whose sets of values differ.
    """
    value_columns = [column for column in after.columns if column != key]
    tagged_dfs = [
        df.withColumn(column, lit(1))
        for df, column in zip((before, after), _ROW_COUNT_COLUMNS)
    ]
    row_counts = materialize(
        union_all(tagged_dfs)
        .groupBy(after.columns)
        .agg(*sum_counts(*_ROW_COUNT_COLUMNS))
    )
    counts_differ = col("rows_before") != col("rows_after")
    changed = materialize(
        salted_lookup_join(
            row_counts,
            row_counts.filter(counts_differ).select(key).distinct(),
            key,
            how="left_semi",
        )
    )

    unpivoted = changed.select(
        key,
        *_ROW_COUNT_COLUMNS,
        posexplode(_to_string_array(value_columns)).alias("place", "value"),
    )
    is_unmatched = (col("rows_before") == 0) | (col("rows_after") == 0)
    changed_positions = sort_array(collect_set(when(is_unmatched, col("place"))))
    diff_by_id = (
        unpivoted.groupBy(key, "place", "value")
        .agg(*sum_counts(*_ROW_COUNT_COLUMNS))
        .groupBy(key)
        .agg(
            *(
                F.sum(when(col("place") == 0, col(column))).alias(column)
                for column in _ROW_COUNT_COLUMNS
            ),
            transform(changed_positions, lambda pos: lit(value_columns)[pos]).alias(
                "changed_columns"
            ),
        )
    )
    change_type = when(col("rows_before") == 0, "inserted").when(
        col("rows_after") == 0, "deleted"
    )
    summaries = diff_by_id.select(
        key,
        change_type.otherwise("updated").alias("change_type"),
        *_ROW_COUNT_COLUMNS,
        F.filter("changed_columns", lambda _: ~is_unmatched).alias("changed_columns"),
    )
    new_rows = changed.filter("rows_after > 0").selectExpr(
        *after.columns, "rows_after AS copies"
    )
    return union_all(
        [lookup_join(new_rows, summaries, key), summaries.filter("rows_after = 0")]
    )


def _to_string_array(columns: Sequence[str]) -> Column:
    return array(*(col(column).cast("string") for column in columns))
