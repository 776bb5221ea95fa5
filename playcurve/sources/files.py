"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self / name))

    def is_file(self, name: str = "") -> bool:
        """Return whether ``name`` is a file. If omitted, check this path itself."""
        return self._fs.isFile(self._new_path(self / name))

    def modified(self) -> datetime:
        millis = self._fs.getFileStatus(self._new_path(self.path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def digest(self, paths: Iterable[str]) -> str:
        """Hash the path, size and modification time of every file at or under these full paths."""
        file_metadata = []
        for path in paths:
            listing = self._fs.listFiles(self._new_path(path), True)
            while listing.hasNext():
                file = listing.next()
                file_metadata.append(
                    (
                        file.getPath().toString(),
                        file.getLen(),
                        file.getModificationTime(),
                    )
                )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def glob(self, pattern: str) -> list[str]:
        """Return the names that match a Hadoop glob pattern, in ascending order."""
        statuses = self._fs.globStatus(self._new_path(self / pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def make_folder(self, name: str) -> str:
        """Create a subfolder if it does not exist, and return its path."""
        self._fs.mkdirs(self._new_path(self / name))
        return self / name

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder; fail if the target exists."""
        target = self._new_path(self / new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(self._new_path(self / name), target):
            raise OSError(f"could not rename {self / name} to {self / new_name}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically; fail if it exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._new_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it on exit."""
        path = self.make_folder(f"scratch-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self._fs.delete(self._new_path(path), True)
