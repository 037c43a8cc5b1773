"""Read input tables from a directory of Parquet tables, in batch or streaming mode."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.sources.files import Folder
from tillbook.sources.schemas import TableSpec


class TableSource(Protocol):
    """Interface for reading a job's input tables."""

    spark: SparkSession
    path: str

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current rows with exactly its declared columns."""

    def check(self, spec: TableSpec) -> None:
        """Raise ``SchemaMismatch`` if the stored schema differs from the declared schema."""

    def relation(self, spec: TableSpec) -> str:
        """Return a ``FROM`` clause expression that reads the table's rows at query time."""


@dataclass(frozen=True)
class ParquetFolder:
    """A directory that stores each table as a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current rows with exactly its declared columns."""
        return self.spark.read.schema(spec.schema).parquet(
            f"{self.path}/{spec.name}.parquet"
        )

    def check(self, spec: TableSpec) -> None:
        """Raise ``SchemaMismatch`` if the stored schema differs from the declared schema."""
        spec.check(self.spark.read.parquet(f"{self.path}/{spec.name}.parquet").schema)

    def relation(self, spec: TableSpec) -> str:
        """Return a ``FROM`` clause expression that reads the table's rows at query time."""
        table_path = (
            f"{Folder(self.spark, self.path).path}/{spec.name}.parquet".replace(
                "`", "``"
            )
        )
        return f"(SELECT {', '.join(spec.columns)} FROM parquet.`{table_path}`)"

    def stream(
        self, spec: TableSpec, *extra_specs: TableSpec, batch_bytes: int
    ) -> DataFrame:
        """Read one or more tables as a single stream, using the first table's schema."""
        names = ",".join(table.name for table in (spec, *extra_specs))
        reader = file_stream(self.spark, batch_bytes).schema(spec.schema)
        return reader.parquet(f"{self.path}/{{{names}}}.parquet")


def file_stream(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Create a file stream reader that limits micro-batch size and accepts late-arriving files.

    By default, Spark silently skips files more than a week older than the newest one.
    """
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
