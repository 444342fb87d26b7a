"""Folder operations that Spark's readers and writers do not provide, for any file system that Spark supports."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString()

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._child(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its URI."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._child(name))
        return f"{self.uri}/{name}"

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        ]

    def file_sizes(self, names: Iterable[str]) -> dict[str, int]:
        """Return file sizes by name, skipping folders and missing paths. Each name costs several JVM calls."""
        statuses = {
            name: self._files.getFileStatus(self._child(name))
            for name in names
            if self.has(name)
        }
        return {
            name: status.getLen()
            for name, status in statuses.items()
            if status.isFile()
        }

    def size_bytes(self, name: str) -> int:
        """Return the total size of all files at or under a path."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def modified_millis(self, name: str) -> int:
        return self._files.getFileStatus(self._child(name)).getModificationTime()

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.uri}")

    def _child(self, name: str):
        return self._to_path(f"{self.uri}/{name}")
