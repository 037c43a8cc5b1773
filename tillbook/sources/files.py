"""List directories and read or write small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata from a directory listing."""

    name: str
    size: int
    modified: int


class Folder:
    """A directory on HDFS, an object store or a local disk. ``path`` is always fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        fs_path = self._hadoop_path(str(path))
        self._fs = fs_path.getFileSystem(hadoop_conf)
        self.path = self._fs.makeQualified(fs_path).toString()

    def _at(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or directory exists at ``rel_path``."""
        return self._fs.exists(self._at(rel_path))

    def size(self, rel_path: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._fs.getContentSummary(self._at(rel_path)).getLength()

    def names(self, rel_path: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._at(rel_path)) if self.exists(rel_path) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def files(self) -> list[FileInfo]:
        """List files sorted by name, treating each subdirectory as one multipart file."""
        if not self.exists():
            raise FileNotFoundError(f"there is no folder {self.path}")
        file_infos = []
        for entry in self._fs.listStatus(self._at("")):
            parts = (
                [entry]
                if entry.isFile()
                else list(self._fs.listStatus(entry.getPath()))
            )
            size = sum(part.getLen() for part in parts)
            modified = max((part.getModificationTime() for part in parts), default=0)
            file_infos.append(FileInfo(entry.getPath().getName(), size, modified))
        return sorted(file_infos)

    def read_json(self, rel_path: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._at(rel_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, rel_path: str, content: Any) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        self.create(rel_path, json.dumps(content, default=str).encode())

    def create(self, rel_path: str, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        target = self._at(rel_path)
        temp_path = self._hadoop_path(
            target.getParent(), f"_pending-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{rel_path} was written by another run")
