"""Access directories and small marker files through Spark's configured Hadoop FileSystem."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store directory. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self, name: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match ``pattern``."""
        statuses = self._files.globStatus(self._at(pattern))
        if not statuses:
            return []
        # Fetch all paths in one JVM call to avoid a Py4J round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")
