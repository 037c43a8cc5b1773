"""Versioned Parquet tables with atomic writes.

Spark's ``overwrite`` deletes before it writes, so a failed job leaves a partial table, and a job
cannot read the table it overwrites. Here each write goes to a new folder, and a small version
file, created last, lists the folders that make up the table. Its *notes* record the writing job's
progress, so data and progress are committed atomically. Each table has one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.operators.frames import create_small_dataframe
from tillbook.operators.joins import lookup_join
from tillbook.session import checkpoint
from tillbook.sources.files import Folder

# Compaction thresholds for deltas (appends or upserts): count, and size relative to the base.
MAX_PENDING_WRITES = 24
MAX_PENDING_FRACTION = 0.1


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Version 0 means the table has never been written."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    partition_by: str | None = None
    upsert_key: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _parquet_index_options(rows: DataFrame) -> dict[str, Any]:
    """Return Parquet write options that let ID lookups skip most row groups and pages."""
    filters = {
        f"parquet.bloom.filter.enabled#{c}": True
        for c in rows.columns
        if c.endswith("_id")
    }
    return filters | {
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.block.row.count.limit": 100_000,
        "parquet.page.row.count.limit": 1000,
    }


class Table:
    """A table whose readers see only committed writes. ``on_publish`` runs after each commit."""

    def __init__(
        self, spark: SparkSession, path: str, on_publish: Callable = lambda table: None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.on_publish = on_publish
        self._latest_seen = Version()

    def current(self) -> Version:
        """Find the latest published version by exponential search, as numbers are contiguous."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(_version_file(number))

        seen, step = self._latest_seen.number, 1
        while not is_missing(seen + step):
            step *= 2
        latest = (
            bisect_left(
                range(seen + step), True, lo=seen + step // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest > seen:
            self._latest_seen = Version(**self.folder.read_json(_version_file(latest)))
        return self._latest_seen

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current().number > 0

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the latest version."""
        return self.current().notes

    def history(self, columns: str) -> DataFrame:
        """Read the commit metadata of all versions, using ``columns`` as the DDL schema."""
        reader = self.spark.read.schema(f"notes struct<{columns}>")
        return reader.json(f"{self.folder.path}/versions").select("notes.*")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        version = self.current()
        if not version.number:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self._latest_rows(version)

    def scan(self, version: Version) -> DataFrame:
        """Read all rows in a version's files, including rows superseded by upserts."""
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return create_small_dataframe(self.spark, [], schema)
        root = f"{self.folder.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{name}" for name in version.folders)).select(
            schema.names
        )

    def create(self, schema: StructType, **notes: Any) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            Draft(self, Version(1, schema.jsonValue())).publish(**notes)

    def draft(
        self, rows: DataFrame, partition_by: str | None = None, **options: Any
    ) -> "Draft":
        """Write ``rows`` with the given Parquet options, without publishing them."""
        number = self.current().number + 1
        folder = f"write_id=v{number}-{uuid.uuid4().hex}"
        writer = rows.write.options(**options)
        writer.parquet(f"{self.folder.path}/data/{folder}", partitionBy=partition_by)
        return Draft(
            self, Version(number, rows.schema.jsonValue(), [folder], partition_by)
        )

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> None:
        """Atomically overwrite the table with ``rows``."""
        self.draft(rows, partition_by).publish(**notes)

    def replace_partitions(
        self, rows: DataFrame, column: str, values: Iterable[Any], **notes: Any
    ) -> None:
        """Overwrite the given partitions with ``rows``, without rewriting other partitions.

        Partition values are dates, months or numbers. A target with no incoming rows is emptied.
        """
        targets = {f"{column}={value}" for value in values}
        current = self.current()
        draft = self.draft(rows, column).version
        written = self.partitions(draft)
        if unexpected := written.keys() - targets:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected)}"
            )
        retained = [
            path
            for name, path in self.partitions(current).items()
            if name not in targets
        ]
        self._succeed(
            current, replace(draft, folders=[*retained, *written.values()]), notes
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Atomically add rows to an append-only table."""
        current = self.current()
        retained = self._folders_to_keep(current)
        if to_compact := current.folders[len(retained) :]:
            rows = self.scan(replace(current, folders=to_compact)).unionByName(rows)
        draft = self.draft(rows, **_parquet_index_options(rows)).version
        self._succeed(current, replace(draft, folders=retained + draft.folders), notes)

    def upsert(
        self, rows: DataFrame, key: str, afresh: bool = False, **notes: Any
    ) -> None:
        """Atomically replace all rows with matching keys and insert rows with new keys.

        Changed keys are spread across all files, so copy-on-write would rewrite the table on
        every load. Upserts use merge-on-read: they write a delta, and reads keep the latest rows
        for each key. If ``afresh`` is set, all existing rows are discarded.
        """
        current = replace(self.current(), folders=[]) if afresh else self.current()
        is_unpartitioned_base = len(current.folders) == 1 and not current.partition_by
        retained = (
            self._folders_to_keep(current)
            if is_unpartitioned_base or current.upsert_key == key
            else []
        )
        if to_compact := current.folders[len(retained) :]:
            existing = self._latest_rows(replace(current, folders=to_compact))
            rows = checkpoint(rows)
            incoming_keys = rows.select(key).distinct()
            rows = lookup_join(
                existing, incoming_keys, key, how="left_anti"
            ).unionByName(rows)
        rows = rows.withColumn("upsert_no", lit(current.number))
        draft = self.draft(rows, **_parquet_index_options(rows)).version
        self._succeed(
            current,
            replace(draft, folders=retained + draft.folders, upsert_key=key),
            notes,
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and abandoned drafts, for a retention job."""
        # A run may have stopped between publishing a version and updating the catalog.
        self.on_publish(self)
        used = {name.split("/")[0] for name in self.current().folders}
        return [
            f"{self.folder.path}/data/{n}"
            for n in self.folder.names("data")
            if n not in used
        ]

    def _succeed(
        self, parent: Version, updated: Version, notes: dict[str, Any]
    ) -> None:
        """Publish ``updated`` as the next version. Fails if ``parent`` is no longer the latest."""
        Draft(self, replace(updated, number=parent.number + 1)).publish(**notes)

    def _latest_rows(self, version: Version) -> DataFrame:
        rows, key = self.scan(version), version.upsert_key
        if key and len(version.folders) > 1:
            # Scan the upserts separately from the base so the planner can tell they are small.
            upserts = self.scan(replace(version, folders=version.folders[1:]))
            latest = upserts.groupBy(key).agg(F.max("upsert_no").alias("latest_no"))
            rows = lookup_join(rows, latest, key, how="left")
            rows = rows.filter("latest_no IS NULL OR latest_no = upsert_no")
        return rows.drop("upsert_no", "latest_no")

    def _folders_to_keep(self, version: Version) -> list[str]:
        """Return the folders that compaction skips. The base is kept while deltas are small."""
        if len(version.folders) <= MAX_PENDING_WRITES:
            return version.folders
        base_bytes, *delta_bytes = (
            self.folder.size(f"data/{name}") for name in version.folders
        )
        return (
            version.folders[:1]
            if sum(delta_bytes) < base_bytes * MAX_PENDING_FRACTION
            else []
        )

    def partitions(self, version: Version) -> dict[str, str]:
        """Map each ``column=value`` to its folder. A version lists whole writes or partitions."""
        partitions = {}
        for folder in version.folders:
            write_dir, _, partition = folder.partition("/")
            names = [partition] if partition else self.folder.names(f"data/{write_dir}")
            partitions |= {name: f"{write_dir}/{name}" for name in names if "=" in name}
        return partitions


@dataclass
class Draft:
    """A staged write that can be validated before it is published."""

    table: Table
    version: Version

    @cached_property
    def rows(self) -> DataFrame:
        """The staged rows, read back from their files."""
        return self.table.scan(self.version)

    def publish(self, **notes: Any) -> None:
        """Commit the draft as the current version. Fails if another run has published first."""
        manifest = asdict(replace(self.version, notes=notes))
        self.table.folder.create_json(_version_file(self.version.number), manifest)
        self.table.on_publish(self.table)
