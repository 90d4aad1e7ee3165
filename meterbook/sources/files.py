"""Metadata operations on any file system Spark can read: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self.system = self.path(location).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.system.makeQualified(self.path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self.system.exists(self.path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory, which may be on another file system."""
        hadoop_path = self.path(path)
        return (
            hadoop_path.getFileSystem(self._settings)
            .getContentSummary(hadoop_path)
            .getLength()
        )

    def _entries(self, directory: str) -> Sequence:
        hadoop_path = self.path(directory)
        return (
            self.system.listStatus(hadoop_path)
            if self.system.exists(hadoop_path)
            else []
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(directory))

    def empty_files(self, directory: str) -> list[str]:
        """Return the names of the zero-byte files in a directory."""
        return [
            entry.getPath().getName()
            for entry in self._entries(directory)
            if not entry.getLen() and entry.isFile()
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self.system.open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self.system.create(self.path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or directory to ``new_path``, which must not exist yet."""
        target = self.path(new_path)
        if self.system.exists(target):
            raise FileExistsError(new_path)
        self.system.mkdirs(target.getParent())
        if not self.system.rename(self.path(path), target):
            raise OSError(f"Could not move {path} to {new_path}.")

    def make_temporary_folder(self, directory: str) -> None:
        """Create a directory, which must not exist yet, and mark it for deletion on application exit."""
        hadoop_path = self.path(directory)
        if self.system.exists(hadoop_path):
            raise FileExistsError(directory)
        self.system.mkdirs(hadoop_path)
        self.system.deleteOnExit(hadoop_path)
