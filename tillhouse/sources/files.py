"""List directories and write small marker files on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._settings)
            .makeQualified(hadoop_path)
            .toString()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._matches(pattern))

    def walk(self, path: str) -> Iterator[str]:
        """Lazily yield all files at or under `path`."""
        file_statuses = self._system.listFiles(self._path(path), True)
        while file_statuses.hasNext():
            yield file_statuses.next().getPath().toString()

    def move(self, path: str, new_path: str) -> None:
        """Move a file or directory to `new_path`, which must not already exist."""
        target = self._path(new_path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(path), target
        ):
            raise OSError(f"{path} could not be moved to {new_path}")

    def footprint(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under `path`."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: str | bytes = "") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def mark(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        if not self.exists(path):
            self.create(path)

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a unique temporary directory under `parent_dir` and delete it on exit."""
        temp_dir = f"{parent_dir}/stage-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
