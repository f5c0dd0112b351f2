"""File utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(
        self, spark: SparkSession, path: str, beside: Location | None = None
    ) -> None:
        """Pass a location on the same file system as ``beside`` to reuse its FileSystem handle."""
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = (
            beside._new_path if beside else spark._jvm.org.apache.hadoop.fs.Path
        )
        self._path = self._new_path(self.path)
        if beside:
            self._fs = beside._fs
        else:
            self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", beside=self)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has_partitions(self) -> bool:
        """Return whether the directory contains Hive-style ``column=value`` partitions."""
        return len(self._fs.globStatus((self / "*=*")._path) or ()) > 0

    def first_data_file(self) -> str | None:
        """Find the first file at or below this path that Spark would read, without a full listing."""
        root = self._fs.makeQualified(self._path).toString()
        files = self._fs.listFiles(self._path, True)
        while files.hasNext():
            path = files.next().getPath().toString()
            if not re.search(r"/[._]", path.removeprefix(root)):
                return path
        return None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Move the file or directory to a new path on the same file system."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()


class ManagedDirectory(Location):
    """A new, uniquely named directory. These are the only paths that the library deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}", beside=parent
        )
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
