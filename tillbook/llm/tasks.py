"""Run Python functions inside Spark tasks on Arrow batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.session import scratch_folder
from tillbook.sources.files import Folder

_ARCHIVE = "tillbook-tasks.zip"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 4096


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless already configured.

    A task holds several off-heap copies of each batch, and long texts reach Spark's default
    limit of 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without its source directory."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = Folder(spark, scratch_folder(spark))
    folder.create(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_ARCHIVE}")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def other_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return all column names except ``excluded``, backtick-quoted to escape special characters."""
    remaining = (name for name in df.columns if name.lower() not in excluded)
    return [f"`{name.replace('`', '``')}`" for name in remaining]


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., tuple],
    inputs: Sequence[Column | str],
    schema: str,
    keep_cols: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``keep_cols`` plus the ``schema`` columns computed per row by ``compute(*inputs)``."""
    types = to_arrow_schema(StructType.fromDDL(schema)).types

    def apply_rowwise(*columns: pa.Array) -> list[pa.Array]:
        return _rows_to_arrays(
            [compute(*row) for row in _arrays_to_rows(columns)], types
        )

    return with_computed_arrays(df, apply_rowwise, inputs, schema, keep_cols)


def with_computed_arrays(
    df: DataFrame,
    compute: Callable[..., list[pa.Array]],
    inputs: Sequence[Column | str],
    schema: str,
    keep_cols: Sequence[str] = ("*",),
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Like :func:`with_computed_columns`, but vectorized over Arrow arrays.

    ``compute`` is called on batch slices of about ``slice_bytes`` bytes.
    """
    prepare_session(df.sparkSession)
    computed_schema = StructType.fromDDL(schema)
    input_cols = [
        col(column) if isinstance(column, str) else column for column in inputs
    ]
    source = df.select(
        *keep_cols, *(column.alias(temp_column_name()) for column in input_cols)
    )
    source = source.drop(*computed_schema.names)
    passthrough_cols = source.columns[: -len(input_cols)]
    source = source.toDF(*(f"_{i}" for i in range(len(source.columns))))
    output_schema = StructType(
        source.schema.fields[: len(passthrough_cols)] + computed_schema.fields
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, slice_bytes):
            columns = batch.columns[: len(passthrough_cols)] + compute(
                *batch.columns[len(passthrough_cols) :]
            )
            yield pa.RecordBatch.from_arrays(columns, output_schema.names)

    return source.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_cols, *computed_schema.names
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``, which yields any number of small rows."""
    prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    types = to_arrow_schema(output_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = iter(
            transform(
                row
                for batch in _slice_batches(batches)
                for row in _arrays_to_rows(batch.columns)
            )
        )
        while chunk := list(islice(output_rows, _SLICE_ROWS)):
            yield pa.RecordBatch.from_arrays(
                _rows_to_arrays(chunk, types), output_schema.names
            )

    return df.mapInArrow(process_batches, output_schema)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_slice = min(
            _SLICE_ROWS, 1 + batch.num_rows * slice_bytes // (1 + batch.nbytes)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _arrays_to_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in columns), strict=True)


def _rows_to_arrays(rows: list[tuple], types: list[pa.DataType]) -> list[pa.Array]:
    columns = zip(*rows, strict=True)
    return [
        pa.array(values, dtype) for values, dtype in zip(columns, types, strict=True)
    ]
