"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._to_path(self.path)
        self._fs = self._folder.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for scanned files."""
        return self._fs.makeQualified(self._folder).toString()

    def contains(self, name: str) -> bool:
        """Return whether the relative path exists under this folder."""
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the size in bytes of the folder or file at this path."""
        return self._fs.getContentSummary(self._folder).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._folder)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)
        statuses = self._fs.globStatus(self._to_path(f"{escaped_path}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths at once to avoid a Py4J round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\n"))

    def publish(self, name: str, content: bytes = b"") -> None:
        """Write a small file under this folder, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder."""
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._to_path(self._folder, name)


class TemporaryFolder(Folder):
    """A uniquely named temporary folder, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/layerflow-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)
