"""Lightweight metadata operations using Spark's Hadoop FileSystem."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(root).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob."""
        matches = self._files.globStatus(self._path(pattern)) or ()
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in matches
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")


class OwnedFolder(Folder):
    """A uniquely named folder under ``parent``. Unlike a plain ``Folder``, it can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._hadoop_path(self.uri), True)
