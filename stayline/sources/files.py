"""File operations for any Hadoop-compatible file system."""

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """One version of a file, identified by its path, size and modification time."""

    path: str
    size: int
    modified: int


def fingerprint(files: Iterable[DataFile]) -> str:
    """Return a short, order-independent hash of the files' metadata."""
    return hashlib.sha256(repr(sorted(map(tuple, files))).encode()).hexdigest()[:24]


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def data_files(self, path: str) -> Iterator[DataFile]:
        """Recursively yield the files at ``path``, skipping names that start with ``_`` or ``.`` as Spark does."""
        for status in self._system.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self.data_files(entry_path)
            else:
                yield DataFile(
                    entry_path, status.getLen(), status.getModificationTime()
                )

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if the path already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()
