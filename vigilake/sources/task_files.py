"""Open files inside Spark tasks, distinguishing corrupt content from storage failures."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class CorruptFileError(Exception):
    """The file was read from storage, but its content is truncated or invalid for its format."""


class _ErrorTrackingFile(io.RawIOBase):
    """Tracks I/O failures, which a decoder would report like any other error."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.failed = file, False
        self.seek, self.tell = file.seek, file.tell
        self.readable = file.readable
        self.seekable = file.seekable

    def readinto(self, buffer) -> int:
        try:
            return self.file.readinto(buffer)
        except OSError:
            self.failed = True
            raise


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


@contextmanager
def open_in_task(path: str) -> Iterator[BinaryIO]:
    """Open a file, wrapping errors raised in the block in :class:`CorruptFileError`.

    Each decoder raises its own exception types for corrupt input, and those must not fail the job.
    Storage and memory errors propagate unchanged.
    """
    file_system, fs_path = locate(path)
    with file_system.open_input_file(fs_path) as file:
        tracked_file = _ErrorTrackingFile(file)
        try:
            yield io.BufferedReader(tracked_file, 1 << 18)
        except Exception as error:
            if tracked_file.failed or isinstance(error, MemoryError):
                raise
            raise CorruptFileError(path) from error
