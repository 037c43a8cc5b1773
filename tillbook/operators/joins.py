"""Join helpers that handle key skew and inputs that outgrow a broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from tillbook.session import checkpoint, shuffle_partitions

# About 100-200 MB per executor when each row is an ID or a file path.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of keys pushed down as an IN filter so the scan can skip non-matching pages.
_MAX_IN_FILTER_KEYS = 200

# A key is hot if it reaches both this row fraction and this row count, so at most about 100 qualify.
_HOT_KEY_FRACTION = 0.01
_HOT_KEY_ROWS = 10_000
_SAMPLE_FRACTION = 0.01

_REPEAT_CHUNK_SIZE = 100_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table.

    Spark broadcasts ``lookup_df`` if it is small; otherwise adaptive query execution (AQE) splits
    the skewed partitions. AQE only does so when both sides are read directly from a shuffle and
    nothing downstream relies on the partitioning. That excludes the common case where one side was
    just aggregated by the join key, so the keys are recoded to give the join its own shuffles.
    """
    types = {field.name: field.dataType for field in df.schema}
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        _recode_join_key(key, types[key]) == _recode_join_key(lookup_key, types[key])
        for key, lookup_key in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _recode_join_key(key: str, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return col(key).cast("binary")
    return bitwise_not(key) if isinstance(data_type, IntegralType) else col(key)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Run a salted :func:`lookup_join` on a raw table scan that may have many exact duplicates.

    AQE measures partitions in compressed bytes, so it misses skew from highly compressible
    duplicates. Hot values of the first key are detected by row count instead: their rows are salted
    across all tasks, and the matching ``lookup_df`` row is replicated per salt. Counts are estimated
    from a sample, which affects only partitioning, never the result. If ``lookup_df`` is small
    enough to broadcast, no sampling or shuffle is needed.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, broadcast(lookup_df), *keys, how=how)
    key = col(keys[0])
    sample_counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_threshold = sample_counts.agg(
        greatest(
            F.sum("count") * _HOT_KEY_FRACTION, lit(_HOT_KEY_ROWS * _SAMPLE_FRACTION)
        )
    )
    hot_keys = sample_counts.filter(col("count") >= hot_threshold.scalar()).agg(
        collect_list(key)
    )
    is_hot = array_contains(hot_keys.scalar(), key)
    num_salts = (
        when(is_hot, shuffle_partitions(df.sparkSession)).otherwise(1).cast("long")
    )

    salted = df.withColumn("_salt", pmod(_deterministic_row_id(df), num_salts))
    replicated = lookup_df.withColumn("_salt", sequence(lit(0), num_salts - 1))
    replicated = replicated.withColumn("_salt", explode("_salt"))
    return lookup_join(salted, replicated, *keys, "_salt", how=how).drop("_salt")


def _deterministic_row_id(df: DataFrame) -> Column:
    """Return a row ID that distinguishes duplicate rows and is stable across task retries.

    A single file scan uses a hash of the file path and row index, which preserves predicate
    pushdown. Other inputs are numbered in arrival order, so they must not be unordered shuffle output.
    """
    metadata_cols = df._jdf.queryExecution().analyzed().metadataOutput()
    if metadata_cols.size() == 1 and metadata_cols.head().name() == "_metadata":
        file_metadata = df.metadataColumn("_metadata")
        return xxhash64(file_metadata["file_path"], file_metadata["row_index"])
    return monotonically_increasing_id()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_with_duplicates(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, where both sides may contain any number of duplicate rows.

    Duplicates in ``right`` are collapsed to a count before the join and expanded afterwards.
    """
    right_counts = right.groupBy(right.columns).agg(count("*").alias("_copies"))
    return repeat_rows(salted_lookup_join(left, right_counts, key), "_copies")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (any positive count) and drop that column."""
    chunk_end = least(col("_first") + _REPEAT_CHUNK_SIZE - 1, count_col)
    return (
        df.withColumn(
            "_first", explode(sequence(lit(1), count_col, lit(_REPEAT_CHUNK_SIZE)))
        )
        .withColumn("_copy", explode(sequence("_first", chunk_end)))
        .drop(count_col, "_first", "_copy")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    The planner assumes anything derived from a large input is large, and by the time AQE has
    runtime statistics, the other side of the join has already been shuffled.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df


def filter_by_keys(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``changes``.

    A small key set needs a scan but no shuffle. A very small one is pushed down as a filter, so
    only matching pages are read.
    """
    changed_keys = broadcast_if_small(changes.select(key).distinct())
    if (in_filter := build_in_filter(changed_keys, key)) is not None:
        return df.filter(in_filter)
    return lookup_join(df, changed_keys, key, how="left_semi")


def build_in_filter(changes: DataFrame, key: str) -> Column | None:
    """Build a pushdown IN filter for the keys in ``changes``, or ``None`` if there are too many."""
    key_values = [
        row[0]
        for row in changes.select(key)
        .distinct()
        .limit(_MAX_IN_FILTER_KEYS + 1)
        .collect()
    ]
    return col(key).isin(key_values) if len(key_values) <= _MAX_IN_FILTER_KEYS else None
