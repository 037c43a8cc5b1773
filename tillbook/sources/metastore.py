"""Register tables and views in the cluster's catalog for SQL users and BI tools.

Everything is registered as a view. Spark resolves views per query and replaces them atomically, so
all sessions see a new version immediately and never see a missing or partially registered table.
"""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.text import sql_literal
from tillbook.sources.tables import Table

_REQUIRED_COLUMNS_KEY = "required_columns"


class Database:
    """A catalog database containing views."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    @classmethod
    def of_folder(cls, spark: SparkSession, path: str) -> "Database":
        """Return a warehouse's database, named after its directory and a hash of its path."""
        prefix = re.sub("[^a-z0-9]+", "_", path.rsplit("/", 1)[-1].lower())[:64]
        return cls(spark, f"{prefix}_{hashlib.sha256(path.encode()).hexdigest()[:8]}")

    def create(self, location: str) -> None:
        """Create the database if it does not exist."""
        location_sql = sql_literal(location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {location_sql}"
        )

    def qualified(self, view: str) -> str:
        """Return the view's qualified name, quoted for SQL."""
        return f"`{self.name}`.`{view}`"

    def define(
        self,
        view: str,
        statement: str,
        description: str | None,
        required: Sequence[str] = (),
    ) -> None:
        """Create or replace a view, recording its ``required`` columns in a table property."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} "
            f"COMMENT {sql_literal(description or '')} "
            f"TBLPROPERTIES ({_REQUIRED_COLUMNS_KEY} = {sql_literal(','.join(required))}) AS {statement}"
        )

    def description(self, view: str) -> str | None:
        """Return the view's description from the catalog."""
        return self.spark.catalog.getTable(self.qualified(view)).description

    def required(self, view: str) -> list[str]:
        """Return the required columns recorded in the view's table properties."""
        props = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(view)} ({_REQUIRED_COLUMNS_KEY})"
        )
        return props.first().value.split(",")

    def read(self, view: str) -> DataFrame:
        """Read the view's current rows."""
        return self.spark.table(self.qualified(view))

    def show_in_session(self, view: str) -> None:
        """Register a temporary view so this session can use the view's unqualified name."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW `{view}` AS TABLE {self.qualified(view)}"
        )


def current_version_sql(table: Table) -> str:
    """Build SQL that reads the table's current version directly from its data files."""
    version = table.current()
    data_dir = f"{table.folder.path}/data"
    fields = [
        field
        for field in StructType.fromJson(version.schema)
        if field.name != "upsert_no"
    ]

    def build_select(template: str) -> str:
        casts = (
            f"CAST({template.format(f.name)} AS {f.dataType.simpleString()})"
            for f in fields
        )
        return "SELECT " + ", ".join(
            f"{cast} AS `{f.name}`" for cast, f in zip(casts, fields)
        )

    def build_relation(folders: list[str]) -> str:
        paths = f"{data_dir}/{{{','.join(folders)}}}".replace("`", "``")
        return f"parquet.`{paths}` WITH ('basePath' = {sql_literal(data_dir)})"

    if not (table.partitions(version) if version.partition_by else version.folders):
        return f"{build_select('NULL')} WHERE false"
    key = version.upsert_key
    select_clause = build_select("`{}`")
    if not key or len(version.folders) == 1:
        return f"{select_clause} FROM {build_relation(version.folders)}"
    base = build_relation(version.folders[:1])
    upserts = build_relation(version.folders[1:])
    return (
        f"WITH upserts AS (SELECT * FROM {upserts}), "
        f"latest AS (SELECT {key}, max(upsert_no) AS upsert_no FROM upserts GROUP BY {key}) "
        f"{select_clause} FROM {base} LEFT ANTI JOIN latest USING ({key}) UNION ALL "
        f"{select_clause} FROM upserts LEFT SEMI JOIN latest USING ({key}, upsert_no)"
    )
