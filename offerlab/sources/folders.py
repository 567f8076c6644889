"""Lightweight file operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        """Return the glob matches, which Hadoop sorts by path. Glob characters in the base path are escaped."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            self._system.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
            or ()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toString()
            .rstrip("/")
        )

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a directory."""
        return self._system.isFile(self._hadoop_path(self.path))

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def count(self, pattern: str) -> int:
        """Count the files and directories that match a glob pattern."""
        return len(self._matches(pattern))

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        return [match.getPath().toString() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in path order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def make(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory without overwriting the destination."""
        if self.exists(dst) or not self._system.rename(self._at(src), self._at(dst)):
            error_type = FileExistsError if self.exists(dst) else OSError
            raise error_type(f"Cannot rename {src} to {dst} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.rename(temp_name, name)
        except OSError:
            self._system.delete(self._at(temp_name), False)
            raise
