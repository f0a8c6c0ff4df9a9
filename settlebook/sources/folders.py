"""Folder utilities for any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_HADOOP_FS_PACKAGE = "org.apache.hadoop.fs"


class _HadoopFileSystem:
    """The Hadoop file system for a path, configured from the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @cached_property
    def path_class(self):
        return getattr(self._spark._jvm, f"{_HADOOP_FS_PACKAGE}.Path")

    @cached_property
    def file_system(self):
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        return self.path_class(f"{self._path}/").getFileSystem(hadoop_conf)

    @cached_property
    def _without_checksums(self):
        """The raw file system, which avoids publishing the hidden checksum files on local disks."""
        gateway = self._spark.sparkContext._gateway
        checksum_fs_class = f"{_HADOOP_FS_PACKAGE}.ChecksumFileSystem"
        if is_instance_of(gateway, self.file_system, checksum_fs_class):
            return self.file_system.getRawFileSystem()
        return self.file_system

    def rename(self, source: str, target: str, replace: bool) -> None:
        file_system = self._without_checksums
        jvm = self._spark._jvm
        source_path = self.path_class(source)
        target_path = self.path_class(target)
        if not replace and file_system.exists(target_path):
            raise FileExistsError(target)
        file_system.mkdirs(target_path.getParent())
        if not file_system.exists(target_path) or target.startswith("file:"):
            if not file_system.rename(source_path, target_path):
                raise OSError(f"cannot rename {source} to {target}")
            return
        # Non-local file systems can only overwrite a file with this call, which is atomic on HDFS.
        rename_enum = getattr(jvm, f"{_HADOOP_FS_PACKAGE}.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        getattr(jvm, f"{_HADOOP_FS_PACKAGE}.FileUtil").rename(
            file_system, source_path, target_path, options
        )


class Folder:
    """A folder that may not exist yet. ``folder / "name"`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._storage = _HadoopFileSystem(spark, self.path)

    def __truediv__(self, name: str) -> Folder:
        subfolder = Folder(self.spark, f"{self.path}/{name}")
        subfolder._storage = self._storage
        return subfolder

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _locate(self, name: str = ""):
        return self._storage.file_system, self._storage.path_class(
            f"{self.path}/{name}"
        )

    def create(self) -> str:
        """Create the folder if it does not exist, and return its resolved URI."""
        file_system, location = self._locate()
        file_system.mkdirs(location)
        return self.address()

    def address(self) -> str:
        """Return an existing folder's fully qualified URI, resolved through any mount table."""
        file_system, location = self._locate()
        return file_system.resolvePath(location).toString()

    def _entries(self) -> list:
        file_system, location = self._locate()
        return (
            list(file_system.listStatus(location))
            if file_system.exists(location)
            else []
        )

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        return sorted(status.getPath().getName() for status in self._entries())

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry, keyed by name."""
        return {
            status.getPath().getName(): status.getLen() for status in self._entries()
        }

    def total_bytes(self) -> int:
        """Return the total size of all files in the folder and its subfolders."""
        file_system, location = self._locate()
        return file_system.getContentSummary(location).getLength()

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        file_system, location = self._locate(name)
        return file_system.exists(location)

    def discard(self, name: str) -> None:
        """Delete a single file that the caller has just written."""
        file_system, location = self._locate(name)
        file_system.delete(location, False)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        file_system, location = self._locate(name)
        stream = file_system.create(location, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON file."""
        self.write_bytes(name, json.dumps(content).encode())

    def read_text(self, name: str) -> str | None:
        """Read a small UTF-8 file, or return None if it does not exist."""
        file_system, location = self._locate(name)
        if not file_system.exists(location):
            return None
        stream = file_system.open(location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_note(self, name: str) -> Any:
        """Read a JSON file, or return None if it is missing or was only partially written."""
        try:
            return json.loads(self.read_text(name) or "null")
        except json.JSONDecodeError:
            return None

    @contextmanager
    def staging(self) -> Iterator[StagingArea]:
        """Create a hidden staging subfolder, deleted on exit unless ``is_pledged`` is set."""
        staging = StagingArea(Folder(self.spark, self.create()))
        file_system, location = staging.folder._locate()
        file_system.mkdirs(location)
        try:
            yield staging
        finally:
            if not staging.is_pledged:
                file_system.delete(location, True)


class StagingArea:
    """A ``folder`` in which files are staged so that each can be published atomically.

    While ``is_pledged`` is set, it survives a failure and a later run can reopen it by ``name``.
    """

    def __init__(self, destination: Folder, name: str | None = None):
        self.folder = destination / (name or f"_staging-{uuid.uuid4().hex}")
        self.is_pledged = False
        self._destination = destination

    def publish(self, staged_name: str, name: str, replace: bool = True) -> None:
        """Move a staged file into the destination folder by renaming it, without copying data."""
        target = self._destination / name
        target._storage.rename((self.folder / staged_name).path, target.path, replace)
