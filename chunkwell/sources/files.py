"""File system helpers for any Hadoop-compatible path: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_name_encoding(spark: SparkSession) -> str:
    """Return the JVM's encoding for local file names, which depends on the locale it was started in."""
    return spark._jvm.System.getProperty("sun.jnu.encoding")


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._path_type(str(path))
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._target = self._files.makeQualified(jvm_path)
        self.path: str = self._target.toString()

    def child(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def parent(self) -> HadoopPath:
        return HadoopPath(self._spark, self._target.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._target)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._target).getLength()

    def is_file(self) -> bool:
        return self._files.isFile(self._target)

    def url_path(self) -> str:
        """Return the URL-encoded path, without scheme and host."""
        return self._target.toUri().getRawPath()

    def name(self) -> str:
        return self._target.getName()

    def matches(self, pattern: str) -> list[HadoopPath]:
        """Return the paths under this directory that match a glob pattern, in sorted order."""
        return [
            HadoopPath(self._spark, status.getPath().toString())
            for status in self._glob(pattern)
        ]

    def last_match(self, pattern: str) -> HadoopPath | None:
        statuses = self._glob(pattern)
        return (
            HadoopPath(self._spark, statuses[len(statuses) - 1].getPath().toString())
            if statuses
            else None
        )

    def count(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def copy_to(self, destination: HadoopPath) -> None:
        copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._files,
            self._target,
            destination._files,
            destination._target,
            False,
            False,
            self._files.getConf(),
        )

    def move_to(self, destination: HadoopPath) -> None:
        """Move this file or directory to ``destination``, which must not already exist."""
        self._files.mkdirs(destination._target.getParent())
        if self._files.exists(destination._target) or not self._files.rename(
            self._target, destination._target
        ):
            raise FileExistsError(destination.path)

    def read(self) -> bytes:
        stream = self._files.open(self._target)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._target.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(self._target) or not self._files.rename(
            temp_path, self._target
        ):
            raise FileExistsError(self.path)

    def new_scratch_child(self, name: str) -> HadoopPath:
        """Create a temporary subdirectory that is deleted on application exit. It must not already exist."""
        child = self.child(name)
        if self._files.exists(child._target) or not self._files.mkdirs(child._target):
            raise FileExistsError(child.path)
        child.remove_at_exit()
        return child

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only for a new directory that the caller just created."""
        self._files.deleteOnExit(self._target)

    def _glob(self, pattern: str) -> Sequence:
        if self.is_file():
            return []
        return (
            self._files.globStatus(
                self._path_type(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
