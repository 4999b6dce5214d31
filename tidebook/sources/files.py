"""File operations for stores, using the Hadoop file system that Spark resolves for each path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    return Folder(spark, path).root


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(str(root))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(path).toString()

    def _path(self, rel_path: str):
        return self._path_class(f"{self.root}/{rel_path}")

    def size(self, rel_path: str = "") -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(rel_path)).getLength()

    def create(self, rel_path: str) -> None:
        self._system.mkdirs(self._path(rel_path))

    def has(self, rel_path: str) -> bool:
        return self._system.exists(self._path(rel_path))

    def modified_at(self, rel_path: str) -> float:
        """Return a file's last modification time in seconds since the Unix epoch."""
        return (
            self._system.getFileStatus(self._path(rel_path)).getModificationTime()
            / 1000
        )

    def names_in(self, rel_path: str) -> list[str]:
        entries = (
            self._system.listStatus(self._path(rel_path)) if self.has(rel_path) else []
        )
        return [entry.getPath().getName() for entry in entries]

    def read_text(self, rel_path: str) -> str:
        stream = self._system.open(self._path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, rel_path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if the target exists."""
        temp_path = self._path(f"{rel_path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(rel_path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def remove(self, rel_path: str) -> None:
        self._system.delete(self._path(rel_path), True)
