"""Hadoop FileSystem helpers for metadata files on Spark's configured file system. Not used for table data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def as_glob(folder: str, pattern: str) -> str:
    """Build a glob for ``pattern`` in ``folder``. File streams accept a single file or missing path only as a glob."""
    return f"{folder}/{{{pattern}}}"


class SharedPath:
    """A path that is accessible to the whole cluster, such as ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_match(self) -> bool:
        """Return whether this path, interpreted as a glob, matches any existing path."""
        return bool(self._files.globStatus(self._path))

    def overlaps(self, other: SharedPath) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_prefix = f"{self}/"
        other_prefix = f"{other}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def file_sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file in this folder that matches the glob ``pattern``."""
        return [
            entry.getLen() for entry in self._files.globStatus((self / pattern)._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str = "") -> None:
        """Atomically create this file with ``text``. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self} exists already; is another run writing to the same place?"
            )


class ManagedFolder(SharedPath):
    """A new, uniquely named folder under ``parent``. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
