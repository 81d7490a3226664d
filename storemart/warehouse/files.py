"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._as_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        hadoop_path = self._as_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called `name` exists."""
        return self._fs.exists(self._child(name))

    def names(self, subdir: str = "", prefix: str = "") -> list[str]:
        """List the names in `subdir` that start with `prefix`; empty if `subdir` does not exist."""
        if not self.has(subdir):
            return []
        entries = self._fs.listStatus(
            self._child(subdir), self._as_filter(f"{prefix}*")
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. See `create`."""
        self.create(name, text.encode("utf-8"))

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file, which must not already exist."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")
