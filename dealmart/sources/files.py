"""File operations that Spark's reader and writer do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Paths created by this process. ``remove_if_claimed`` never deletes any other path.
_claimed: set[str] = set()


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


class Location:
    """A file or folder on local or shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def files(self) -> list[FileInfo]:
        """Return metadata for this file, or for this folder's entries, sorted by name."""
        statuses = self._file_system.listStatus(self._path)
        return sorted(
            FileInfo(s.getPath().toString(), s.getLen(), s.getModificationTime())
            for s in statuses
        )

    def last_match(self) -> Location | None:
        """Treat this path as a glob pattern and return its last match in name order."""
        matches = self._file_system.globStatus(self._path)
        return (
            Location(self._spark, matches[-1].getPath().toString()) if matches else None
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by writing and renaming a temporary file. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"another writer has created {self._path.toString()}")
        _claimed.add(self.full_path())

    def claim(self) -> None:
        """Register this path as owned by this process before creating it. It must not already exist."""
        if self.exists():
            raise FileExistsError(f"{self._path.toString()} exists already")
        _claimed.add(self.full_path())

    def remove_if_claimed(self) -> bool:
        """Delete this path if this process created it, and return whether it was deleted."""
        if self.full_path() not in _claimed:
            return False
        _claimed.remove(self.full_path())
        return self._file_system.delete(self._path, True)

    def full_path(self) -> str:
        return self._file_system.makeQualified(self._path).toString()


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/dealmart-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
