"""File system operations on any storage accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A fully qualified path that resolves to the same location for Spark and for Python tasks on every executor."""

    spark: SparkSession
    uri: str

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> SharedPath:
        """Resolve `location` against the session's default file system."""
        fs, path = cls(spark, str(location))._hadoop()
        return cls(spark, fs.makeQualified(path).toString())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._hadoop()
        return fs.isDirectory(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def entries(self) -> Iterator[SharedPath]:
        """Yield the immediate children of this folder, if it exists."""
        fs, path = self._hadoop()
        if fs.exists(path):
            for status in fs.listStatus(path):
                yield self / status.getPath().getName()

    def create(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def move_to(self, target: SharedPath) -> None:
        fs, path = self._hadoop()
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")


class WorkFolder(SharedPath):
    """A uniquely named temporary folder. Only this path type supports deletion, as it holds just this run's files."""

    def __init__(self, parent: SharedPath, purpose: str) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{purpose}_{uuid.uuid4().hex}")

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Remove the folder when the application ends."""
        fs, path = self._hadoop()
        fs.deleteOnExit(path)
