"""A versioned commit log that atomically adds immutable data files to a table.

Each write goes to a new data folder, which becomes visible to readers only when a commit file
referencing it is published under the next version number. A job interrupted before it commits
therefore leaves the table unchanged, and readers are isolated from concurrent writes.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from settlebook.sources.folders import Folder

_COMMIT_LOG_DIR = "_commits"
_DATA_DIR_PREFIX = "write="


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed since this write began."""


@dataclass(frozen=True)
class Commit:
    """One version of a table.

    Attributes:
        version: The version number, starting at 1.
        committed_at: The commit timestamp, in UTC.
        schema: The table schema, as JSON.
        data: The data locations, in a format specific to the table type.
        facts: Custom metadata supplied by the writer, such as a delivery number.
    """

    version: int
    committed_at: str
    schema: dict
    data: dict[str, Any]
    facts: dict[str, Any]


EMPTY_COMMIT = Commit(0, "", {}, {}, {})


@dataclass(frozen=True)
class StagedWrite:
    """Staged ``rows`` that become part of their table when ``commit(**metadata)`` is called."""

    rows: DataFrame
    commit: Callable[..., Commit]


class CommitLog:
    """The version history of the table stored in a folder."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def _note(self, version: int) -> str:
        return f"{_COMMIT_LOG_DIR}/{version:010}.json"

    def latest(self) -> Commit:
        """Return the latest commit or ``EMPTY_COMMIT``, using exponential search, not a listing."""

        def is_missing(version: int) -> bool:
            return not self.folder.holds(self._note(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return self.get(version) if version else EMPTY_COMMIT

    def get(self, version: int | None = None) -> Commit:
        """Return the commit for ``version`` (default: latest), or raise ``FileNotFoundError``."""
        if version is None:
            if (commit := self.latest()).version:
                return commit
        elif entry := self.folder.read_note(self._note(version)):
            return Commit(**entry)
        raise FileNotFoundError(f"{self.folder.path} holds no such version of a table")

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self.get(version) for version in range(1, self.latest().version + 1)]

    def data_folder(self, base: Commit) -> Folder:
        """Return a unique data folder for the version after ``base``."""
        return (
            self.folder
            / f"{_DATA_DIR_PREFIX}{base.version + 1:010}-{uuid.uuid4().hex[:12]}"
        )

    def read(self, schema: dict, relative_paths: Collection[str]) -> DataFrame:
        """Read the Parquet files under the given data folders or subfolders."""
        reader = self.folder.spark.read.schema(StructType.fromJson(schema))
        paths = ((self.folder / relative_path).path for relative_path in relative_paths)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def add(
        self, base: Commit, schema: dict, data: dict[str, Any], /, **metadata: Any
    ) -> Commit:
        """Commit the version after ``base``, or raise ``ConcurrentWriteError`` if it exists."""
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        commit = Commit(base.version + 1, now, schema, data, metadata)
        with self.folder.staging() as staging:
            staging.folder.write_note("commit.json", asdict(commit))
            try:
                staging.publish(
                    "commit.json", self._note(commit.version), replace=False
                )
            except FileExistsError:
                message = (
                    f"version {commit.version} of {self.folder.path} exists already"
                )
                raise ConcurrentWriteError(message) from None
        return commit

    def folders_besides(self, referenced: Collection[str]) -> list[Folder]:
        """List the data folders not in ``referenced``, skipping writes that may be in progress."""
        next_version_prefix = f"{_DATA_DIR_PREFIX}{self.latest().version + 1:010}"
        names = (
            name
            for name in self.folder.names()
            if name.startswith(_DATA_DIR_PREFIX) and name < next_version_prefix
        )
        return [self.folder / name for name in names if name not in referenced]
