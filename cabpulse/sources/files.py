"""File operations that PySpark lacks, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._path_class(self.root).getFileSystem(self._settings)

    def location(self, name: str) -> str:
        """Return the full path of ``name``, for Spark's readers and writers."""
        return f"{self.root}/{name}"

    def resolve(self, location: str) -> str:
        """Return a fully qualified URI that later jobs can use. ``location`` must exist but may be outside this folder."""
        path = self._path_class(str(location))
        file_system = path.getFileSystem(self._settings)
        if not file_system.exists(path):
            raise FileNotFoundError(f"{location} does not exist.")
        return file_system.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(name))

    def matching(self, pattern: str) -> Iterator[str]:
        """Yield the names that match a glob pattern, in descending order."""
        depth = pattern.count("/") + 1
        for file_status in reversed(self._fs.globStatus(self._path(pattern)) or []):
            yield "/".join(file_status.getPath().toString().split("/")[-depth:])

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, which must not already exist."""
        if self.exists(name) or not self._fs.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(
                f"{self.location(name)} was written by another job in the meantime."
            )

    def _path(self, name: str) -> JavaObject:
        return self._path_class(self.location(name))
