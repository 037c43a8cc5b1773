"""Discover CSV exports and read their lines.

A *landing directory* has one subdirectory per export, named by date (``2026-05-01``). Each *data
file* in it is named by table and number (``order_items 2.csv``). Other files are ignored.
A large data file may instead be a directory of that name containing numbered part files.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    left,
    length,
    monotonically_increasing_id,
    regexp_replace,
    split,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillbook.operators.joins import broadcast_if_small
from tillbook.sources.files import FileInfo, Folder
from tillbook.sources.inputs import file_stream
from tillbook.sources.schemas import RAW_TABLES, TableSpec

_EXPORT_NAME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def data_file_pattern(*specs: TableSpec) -> str:
    """Build a regex matching the data file names of the given tables."""
    return rf"(?:{'|'.join(spec.entity for spec in specs)}) [0-9]+\.csv"


@dataclass(frozen=True)
class Export:
    """A point-in-time file listing of one full shop export."""

    folder: str
    export_date: date
    files: tuple[FileInfo, ...]

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, export_date: date | None = None
    ) -> "Export":
        """List an export directory. By default, ``export_date`` is parsed from its name."""
        export_dir = Folder(spark, path)
        export_date = export_date or date.fromisoformat(
            export_dir.path.rsplit("/", 1)[-1]
        )
        return cls(export_dir.path, export_date, tuple(export_dir.files()))

    def data_files(self, spec: TableSpec) -> list[FileInfo]:
        """Return the table's data files."""
        return [
            file
            for file in self.files
            if re.fullmatch(data_file_pattern(spec), file.name)
        ]

    def paths(self, spec: TableSpec) -> list[str]:
        """Return the full paths of the table's data files."""
        return [f"{self.folder}/{file.name}" for file in self.data_files(spec)]

    @property
    def revision(self) -> str:
        """A fingerprint that changes whenever a data file is added, removed or modified."""
        listing = [tuple(file) for spec in RAW_TABLES for file in self.data_files(spec)]
        return f"{self.export_date}-{hashlib.sha256(repr(listing).encode()).hexdigest()[:12]}"


def find_exports(spark: SparkSession, landing: str) -> list[Export]:
    """List the exports in a landing directory, oldest first."""
    root = Folder(spark, landing)
    if not root.exists():
        raise FileNotFoundError(f"there is no landing folder {root.path}")
    names = [name for name in root.names() if re.fullmatch(_EXPORT_NAME_PATTERN, name)]
    return [Export.open(spark, f"{root.path}/{name}") for name in names]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` of the files with its ``export_date``, ``file_name`` and ``line_no``."""
    return number_lines(_scan(spark.read, list(paths)))


def stream_lines(
    spark: SparkSession, landing: str, spec: TableSpec, batch_bytes: int
) -> DataFrame:
    """Stream lines from a table's incoming files. Pass each micro-batch to :func:`number_lines`."""
    lines = _scan(file_stream(spark, batch_bytes), f"{landing}/*/{spec.entity} *.csv")
    return lines.filter(
        col("file_path").rlike(_data_path_pattern(_EXPORT_NAME_PATTERN, spec))
    )


def _data_path_pattern(export_pattern: str, *specs: TableSpec) -> str:
    """Build a file path regex with capture groups for the export and data file names."""
    return f"/({export_pattern})/({data_file_pattern(*specs)})(?:/[^/]*)?$".replace(
        " ", "%20"
    )


def _scan(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    return reader.text(paths, lineSep="\n").select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        when(col("value").endswith("\r"), left("value", length("value") - 1))
        .otherwise(col("value"))
        .alias("line"),
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Add per-file line numbers without shuffling the lines or requiring one task per file.

    Large files are read in splits, and the lines of each split get consecutive row IDs. A first
    pass counts the lines per split to compute the offset from row IDs to line numbers.
    """
    split_keys = ["file_path", "split_start"]
    lines = raw_lines.withColumn("row_id", monotonically_increasing_id())
    path = regexp_replace(
        "file_path", _data_path_pattern("[^/]*", *RAW_TABLES), "/$1/$2"
    )
    file_window = Window.partitionBy(path).orderBy(length("file_path"), *split_keys)
    cumulative_lines = F.sum("lines").over(file_window)
    path = split(path, "/")
    split_offsets = (
        lines.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .select(
            *split_keys,
            element_at(path, -2).try_cast("date").alias("export_date"),
            url_decode(element_at(path, -1)).alias("file_name"),
            (cumulative_lines - col("last_id")).alias("shift"),
        )
    )
    return lines.join(broadcast_if_small(split_offsets), split_keys).select(
        "export_date",
        "file_name",
        (col("row_id") + col("shift")).alias("line_no"),
        "line",
    )
