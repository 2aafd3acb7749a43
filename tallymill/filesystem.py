"""File system metadata operations, using the session's Hadoop configuration to resolve paths."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

PathLike = str | os.PathLike
Paths = PathLike | Sequence[PathLike]

# The JVM class that Spark uses to resolve paths.
_PATH_CLASS = "org.apache.hadoop.fs.Path"


def to_path_list(paths: Paths) -> list[str]:
    """Normalize a path or sequence of paths to a list of strings."""
    if isinstance(paths, (str, os.PathLike)):
        return [os.fspath(paths)]
    if not isinstance(paths, Sequence):
        # A job's validation would exhaust an iterator, leaving no paths to read.
        raise TypeError("give one path or a list of paths")
    return [os.fspath(path) for path in paths]


def get_input_files(df: DataFrame) -> list[str]:
    """Return the percent-decoded input file paths of `df`."""
    return [unquote(uri) for uri in df.inputFiles()]


class Location:
    """A path or glob on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self._new_path = getattr(spark._jvm, _PATH_CLASS)
        raw_path = self._new_path(os.fspath(path))
        self._system = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(raw_path)

    def __str__(self) -> str:
        """Return the fully qualified path, without percent-encoding."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Return the sorted paths that match this glob."""
        statuses = self._system.globStatus(self._path) or []
        return [status.getPath().toString() for status in statuses]

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths generated by the running job."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        if self.exists():
            return False
        temp_path = self._new_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return self._system.rename(temp_path, self._path)
