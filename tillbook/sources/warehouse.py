"""The warehouse that every job writes to: a folder of versioned tables and run logs."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import scratch_folder
from tillbook.sources.files import Folder
from tillbook.sources.inputs import ParquetFolder, TableSource
from tillbook.sources.metastore import Database, current_version_sql
from tillbook.sources.schemas import ORDERS, RAW_TABLES, TableSpec
from tillbook.sources.tables import Table


class RunLog:
    """A persistent log of completed steps, used to resume an interrupted job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def get(self, step: str) -> dict[str, Any] | None:
        """Return a step's recorded result, or ``None`` if it has not completed."""
        filename = f"{step}.json"
        return (
            self._folder.read_json(filename) if self._folder.exists(filename) else None
        )

    def record(self, step: str, result: Mapping[str, Any]) -> None:
        """Record the result of a completed step."""
        self._folder.create_json(f"{step}.json", result)

    def entries(self, schema_ddl: str, steps: Iterable[str]) -> DataFrame:
        """Read the results of completed steps using the given DDL schema."""
        paths = [f"{self._folder.path}/{step}.json" for step in steps]
        return self._spark.read.schema(schema_ddl).json(paths, mode="FAILFAST")


class Warehouse:
    """A folder of named tables that also serves as a source for the raw tables loaded into it.

    Without a path, it is an empty scratch warehouse in the cluster's shared folder, for one-off
    runs. Otherwise its catalog ``database`` exposes the current version of each table that has a
    description (such as raw tables and marts) or has been explicitly registered.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = Folder(spark, path or scratch_folder(spark)).path
        self.database = Database.of_folder(spark, self.path)
        self._is_lasting = bool(path)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark, f"{self.path}/tables/{name}", partial(self._follow, name)
        )

    def log(self, run_name: str) -> RunLog:
        """Return the log for the named run."""
        return RunLog(self.spark, f"{self.path}/logs/{run_name}")

    def table_names(self) -> list[str]:
        """List the names of all published tables."""
        names = Folder(self.spark, self.path).names("tables")
        return [name for name in names if self.table(name).exists()]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a loaded table's current version, selecting only its declared columns."""
        return self.table(spec.name).read().select(*spec.columns)

    def check(self, spec: TableSpec) -> None:
        """Raise ``SchemaMismatch`` if a declared column is missing or has a different type."""
        spec.check(self.table(spec.name).read().schema)

    def publish(self, name: str, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table, refresh its session view and return the rows read from storage."""
        draft = self.table(name).draft(rows)
        draft.publish(**notes)
        self.show_in_session(name)
        return draft.rows

    def relation(self, spec: TableSpec) -> str:
        """Register a loaded table and return its qualified name for a SQL ``FROM`` clause."""
        self.register(spec.name)
        return self.database.qualified(spec.name)

    def create_database(self) -> Database:
        """Create the warehouse's database if it does not exist, and return it."""
        self.database.create(f"{self.path}/catalog")
        return self.database

    def register(self, name: str) -> None:
        """Register the table's current version in the warehouse's database."""
        table = self.table(name)
        if not table.exists():
            raise FileNotFoundError(
                f"nothing has been published in {table.folder.path}"
            )
        description = table.notes().get("description")
        required = next((spec.required for spec in RAW_TABLES if spec.name == name), ())
        self.create_database().define(
            name, current_version_sql(table), description, required
        )

    def share(self, names: Iterable[str], database: str) -> None:
        """Expose warehouse tables and views in another database as views that stay up to date."""
        source_db = self.database
        target_db = Database(self.spark, database)
        target_db.create(f"{self.path}/catalog/{database}")
        for name in names:
            if self.table(name).exists():
                self.register(name)
            target_db.define(
                name, f"TABLE {source_db.qualified(name)}", source_db.description(name)
            )

    def show_in_session(self, name: str) -> None:
        """Make a table queryable by its unqualified name in this session."""
        if self._is_registered(name):
            self.database.show_in_session(name)
        else:
            self.table(name).read().createOrReplaceTempView(name)

    def _is_registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.database.qualified(name))

    def _follow(self, name: str, table: Table) -> None:
        if (self._is_lasting and "description" in table.notes()) or self._is_registered(
            name
        ):
            self.register(name)


def open_tables(spark: SparkSession, path: str) -> TableSource:
    """Open the input tables at ``path``, detecting whether it is a warehouse or Parquet folder."""
    folder = Folder(spark, path)
    source_cls = (
        Warehouse if folder.exists(f"tables/{ORDERS.name}/versions") else ParquetFolder
    )
    return source_cls(spark, folder.path)
