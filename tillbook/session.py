"""Spark session setup, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Target compressed input size for tasks that keep an in-memory entry for almost every row.
TASK_BYTES = 8 << 20
_UNKNOWN_SIZE = 2**63 - 1

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompiling the same stages in jobs that iterate over loads or levels.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-order lists are short, so many fit in a hash table before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_THROUGHPUT_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillbook")
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with partition counts set to ``cores``."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": _THROUGHPUT_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            **(settings or {}),
        }
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for steps that are costly for their size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_tasks(*frames: DataFrame) -> Iterator[None]:
    """Temporarily reduce partition sizes for grouping or sorting ``frames`` by ID.

    Spark sizes tasks by compressed bytes, but IDs take about 20x that space in a hash table.
    This caps scan and shuffle partition sizes and scales the shuffle partition count with the
    input size, so more data produces more tasks rather than larger ones. Unlike ``repartition``,
    it preserves map-side aggregation of hot keys. The original settings are restored on exit.
    """
    spark = frames[0].sparkSession
    as_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    size_keys = (
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.files.maxPartitionBytes",
    )
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    original = {key: spark.conf.get(key, None) for key in (*size_keys, partitions_key)}
    overrides = {
        k: TASK_BYTES
        for k in size_keys
        if not original[k] or as_bytes(original[k]) > TASK_BYTES
    }
    # Rows are about twice as large in a shuffle as in Parquet.
    num_partitions = 2 * _estimate_input_bytes(frames) // TASK_BYTES
    if num_partitions > int(original[partitions_key] or shuffle_partitions(spark)):
        overrides[partitions_key] = num_partitions
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if original[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original[key])


@contextmanager
def sorted_aggregation(spark: SparkSession) -> Iterator[None]:
    """Temporarily force sort-based aggregation for collecting lists by key.

    By default, the partial and final aggregations each start with a hash table and fall back to
    sorting, and a sort-merge join then sorts the result again. Here one sort serves all three.
    The original setting is restored on exit.
    """
    key = "spark.sql.execution.useObjectHashAggregateExec"
    original = spark.conf.get(key)
    spark.conf.set(key, False)
    try:
        yield
    finally:
        spark.conf.set(key, original)


def _estimate_input_bytes(frames: Iterable[DataFrame]) -> int:
    """Estimate the total size of the DataFrames' source tables, counting each table once."""
    sizes = set()
    for df in frames:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                sizes.add(leaf.relation().sizeInBytes())
    return sum(sizes - {_UNKNOWN_SIZE})


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    It must be configured on a cluster. Local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder on shared storage")
        shared_dir = tempfile.mkdtemp(prefix="tillbook-")
    if not current_dir or urlparse(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tillbook-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back.

    This enables column pruning and gives the planner an accurate size for choosing a join strategy.
    The table is written to a new directory that is deleted when the application exits.
    """
    scratch_dir = scratch_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    rows.write.parquet(scratch_dir)
    fs_path = sc._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs_path.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(fs_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Run :func:`materialize` within a :func:`small_tasks` context."""
    with small_tasks(rows):
        return materialize(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory.

    Spark cleans up unreferenced checkpoints, which suits iterative and streaming jobs.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_in_parallel(
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run a few independent Spark jobs concurrently and return their results in input order.

    Jobs on small tables can then use the cores left idle by a large job's last tasks.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        return [future.result() for future in futures]
