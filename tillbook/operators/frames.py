"""DataFrame helpers for unions, literal data and total rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, grouping, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.money import sum_amounts

TOTAL_LABEL = "Total"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_total_row(df: DataFrame, label_col: str, amount_col: str) -> DataFrame:
    """Sum ``amount_col`` by ``label_col`` and add an ``is_total`` row, even for empty input."""
    rollup_df = df.rollup(label_col).agg(
        (grouping(label_col) == 1).alias("is_total"), *sum_amounts(amount_col)
    )
    empty_total = create_small_dataframe(df.sparkSession, [(True,)], "is_total boolean")
    display_label = (
        when(col("is_total"), TOTAL_LABEL).otherwise(col(label_col)).alias(label_col)
    )
    return (
        union_all([rollup_df, empty_total])
        .groupBy(display_label, "is_total")
        .agg(*sum_amounts(amount_col))
    )
