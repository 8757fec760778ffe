"""Lightweight file operations on the file system that Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class SharedPath:
    """A path on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
        return self._fs.makeQualified(self._path).toString()

    def split(self) -> tuple[str, str]:
        """Return the parent directory and the base name."""
        path = self._fs.makeQualified(self._path)
        return path.getParent().toString(), path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def head(self, max_bytes: int = 1_024) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(max_bytes)).decode("utf-8", "replace")
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}")

    def create(self, text: str = "") -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = SharedPath(
            self._spark, self._path.getParent().toString()
        ) / unique_name("_draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was written by another job")


class OwnedFolder(SharedPath):
    """A uniquely named directory owned by this run. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = unique_name(prefix)
        super().__init__(spark, f"{parent}/{self.name}")

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make()
        self._fs.deleteOnExit(self._path)


class Journal:
    """An append-only commit log, stored as a directory of sequentially numbered JSON records.

    A job writes its data to a new directory, then commits by appending a record that references it.
    Data left by an interrupted job is never committed, so it is invisible to readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = SharedPath(spark, path)
        self._known = 0

    def __len__(self) -> int:
        """Count the records using exponential search, which relies on contiguous record numbers."""
        step = 1
        while step:
            if self._record(self._known + step - 1).exists():
                self._known, step = self._known + step, step * 2
            else:
                step //= 2
        return self._known

    def __getitem__(self, number: int) -> dict[str, Any]:
        return json.loads(self._record(number).read_text())

    def append(self, record: dict[str, Any]) -> None:
        self._record(len(self)).create(json.dumps(record))

    def latest(self) -> dict[str, Any] | None:
        count = len(self)
        return self[count - 1] if count else None

    def records(self) -> list[dict[str, Any]]:
        return [self[number] for number in range(len(self))]

    def _record(self, number: int) -> SharedPath:
        return self._folder / f"{number:010d}.json"
