"""Exact column profiling for the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from tillbook.functions.money import MONEY
from tillbook.operators.frames import create_small_dataframe, union_all
from tillbook.session import materialize_in_small_tasks
from tillbook.sources.inputs import TableSource
from tillbook.sources.schemas import DATE, INTEGER, RAW_TABLES, TEXT, TableSpec

_COLUMNS = [(spec.name, name) for spec in RAW_TABLES for name in spec.columns]

# Unpivoted values use one field per data type to preserve each type's sort order.
_VALUE_FIELD_TYPES = {"text": TEXT, "day": DATE, "integer": INTEGER, "money": MONEY}


def profile_columns(source: TableSource) -> DataFrame:
    """Compute each column's non-null count, distinct count, min, max and most frequent value.

    Each table is scanned once, and the values of all columns are counted in one shuffle. The
    aggregation runs in small tasks because high-cardinality IDs each need a hash table entry.
    """
    unpivoted = union_all(
        _unpivot_columns(source.read(spec), spec) for spec in RAW_TABLES
    )
    value = struct(*_VALUE_FIELD_TYPES)
    profiles = materialize_in_small_tasks(
        unpivoted.groupBy("column_no", *_VALUE_FIELD_TYPES)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("value_count"),
            count("*").alias("distinct_count"),
            _as_text(F.min(value)).alias("min_value"),
            _as_text(F.max(value)).alias("max_value"),
            _as_text(F.min(struct(-col("count"), *_VALUE_FIELD_TYPES))).alias(
                "top_value"
            ),
            F.max("count").alias("top_count"),
        )
    )
    column_names = create_small_dataframe(
        source.spark,
        [(index, *column) for index, column in enumerate(_COLUMNS)],
        "column_no int, table_name string, column_name string",
    )
    return column_names.join(profiles, "column_no", "left").drop("column_no").fillna(0)


def _unpivot_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    structs = [
        struct(
            lit(_COLUMNS.index((spec.name, name))).alias("column_no"),
            *(
                (
                    col(name) if dtype == field_type else lit(None).cast(field_type)
                ).alias(field)
                for field, field_type in _VALUE_FIELD_TYPES.items()
            ),
        )
        for name, dtype in spec.columns.items()
    ]
    return df.select(inline(array(*structs))).dropna(
        how="all", subset=list(_VALUE_FIELD_TYPES)
    )


def _as_text(value_struct: Column) -> Column:
    return coalesce(
        *(value_struct[field].cast("string") for field in _VALUE_FIELD_TYPES)
    )
