"""Lightweight metadata operations on any Hadoop file system configured in Spark."""

import itertools
import re
import uuid
from collections.abc import Callable
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files in a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count(spark: SparkSession, path: str) -> int:
    """Return the number of files under a folder, or 1 for a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Return a folder's entries as ``{name: is_folder}``, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = file_system.listStatus(hadoop_path)
    return dict(
        sorted((entry.getPath().getName(), entry.isDirectory()) for entry in entries)
    )


def last_modified(spark: SparkSession, pattern: str) -> int:
    """Return the latest modification time (epoch ms) of glob matches and their direct children."""
    file_system, glob_path = _resolve_hadoop_path(spark, pattern)
    matches = (
        file_system.globStatus(glob) or ()
        for glob in (glob_path, glob_path.suffix("/*"))
    )
    return max(
        (entry.getModificationTime() for entries in matches for entry in entries),
        default=0,
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}")


class TemporaryFolder:
    """A uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def write_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Call ``write`` on a numbered path in ``folder``, unless an earlier attempt completed.

    Returns the path of the completed write. Partial output from failed attempts is skipped.
    """
    for attempt in itertools.count():
        path = f"{folder}/{attempt}"
        if exists(spark, f"{path}/_FINISHED"):
            return path
        if not exists(spark, path):
            write(path)
            write_text_atomic(spark, f"{path}/_FINISHED", "")
            return path


def plain_path(uri: str) -> str:
    """Convert a percent-encoded URI from a file scan to the format of :func:`qualify_path`."""
    return unquote(uri).replace(":///", ":/", 1)


def verbatim(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
