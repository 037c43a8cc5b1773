"""Temporary tables for intermediate results, scoped to a single job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a temporary table on shared storage.

    A written table survives executor loss, so its shuffle files are cleaned up immediately.
    Tables are written to a new directory that is deleted when the context exits. Use
    ``materialize`` for any result that is read after that.
    """
    scratch_dir = scratch_folder(spark)
    table_ids = count()

    def materialize_table(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield materialize_table
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_cleanup)
        fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            fs_path, True
        )
