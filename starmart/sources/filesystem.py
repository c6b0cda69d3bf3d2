"""Metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starmart.errors import TargetError
from starmart.runtime import new_scratch_path


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(location))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named scratch folder under the shared folder and delete it on exit."""
        folder = cls(spark, new_scratch_path(spark, prefix))
        folder._files.mkdirs(folder._path(""))
        try:
            yield folder
        finally:
            folder._files.delete(folder._path(""), True)

    def __truediv__(self, rel_path: str) -> str:
        return f"{self.uri}/{rel_path}"

    def resolved_uri(self) -> str:
        """Return ``uri`` with mount points and symbolic links resolved. The folder must exist."""
        resolved = self._files.resolvePath(self._path("")).toString().rstrip("/")
        scheme, _, path = resolved.partition(":")
        return f"file:{os.path.realpath(path)}" if scheme == "file" else resolved

    def exists(self, rel_path: str = "") -> bool:
        return self._files.exists(self._path(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        entries = self._files.listStatus(self._path(rel_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, rel_path: str) -> str:
        stream = self._files.open(self._path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Atomically create a text file. Raises ``TargetError`` if it already exists."""
        temp_path = self._path(f"{rel_path}.{uuid.uuid4().hex}.partial")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(rel_path) or not self._files.rename(
            temp_path, self._path(rel_path)
        ):
            self._files.delete(temp_path, False)
            raise TargetError(f"another job wrote {self / rel_path} first")

    def _path(self, rel_path: str):
        return self._path_class(self / rel_path)
