"""Access to shared storage from Python tasks, bypassing Spark's readers and writers."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from settlebook.sources.folders import Folder

_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")


def get_executor_path(folder: Folder) -> str:
    """Return an existing folder's URI for executors. Raise if PyArrow lacks its file system."""
    uri = folder.address()
    if uri.partition(":")[0] not in _SCHEMES:
        raise ValueError(f"tasks cannot open {uri}; use one of {', '.join(_SCHEMES)}")
    return uri


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path to a PyArrow file system and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` only once it is complete."""
    file_system, fs_path = resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)
