"""Helpers for keying documents and joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from tillbook.llm.tasks import temp_column_name

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOC_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8 bytes, replacing malformed sequences with U+FFFD."""
    return data.decode(errors="replace")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``DOC_KEY`` and its text as the binary column ``data``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(utf8()).alias("text_hash"),
        utf8().alias("data"),
    )


def min_by_doc_id(*extra_columns: str) -> Column:
    """Aggregate to the ``DOC_KEY`` and ``extra_columns`` of the smallest ID, nulls last."""
    return F.min(struct(isnull("doc_id").alias("lacks_id"), *DOC_KEY, *extra_columns))


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results``, which must have at most one row per ``DOC_KEY``, to ``docs``.

    Duplicate texts have their own IDs, so even a large duplicate group does not skew the join.
    """
    doc_hash_col = temp_column_name()
    result_id_col = temp_column_name()
    result_hash_col = temp_column_name()
    results = results.withColumnsRenamed(
        {"doc_id": result_id_col, "text_hash": result_hash_col}
    )
    docs = docs.withColumn(doc_hash_col, xxhash64(utf8())).drop(*results.columns)
    same_id = col("doc_id").cast("long").eqNullSafe(col(result_id_col))
    joined = docs.join(
        results, same_id & (col(doc_hash_col) == col(result_hash_col)), how
    )
    return joined.drop(doc_hash_col, result_id_col, result_hash_col)
