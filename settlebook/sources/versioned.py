"""Versioned tables that support read-modify-write updates and time travel."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame

from settlebook.functions.names import batch_folder
from settlebook.sources.commits import Commit, CommitLog, StagedWrite
from settlebook.sources.folders import Folder
from settlebook.sources.tables import (
    Scope,
    repartition_for_write,
    list_partition_folders,
)

# Computes the new rows of the affected partitions from their existing rows and incoming changes.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class VersionedTable:
    """A copy-on-write Parquet table partitioned by batch or by another expression.

    Each version maps partitions to data folders. A write stores only the partitions it changes,
    once, and shares the rest with the previous version. Data files are immutable, so new rows can
    be derived from the table itself and earlier reads remain valid.
    """

    def __init__(
        self,
        folder: Folder,
        column: str = "batch",
        value: Callable[[], Column] = batch_folder,
    ):
        self.folder = folder
        self.commits = CommitLog(folder)
        self._column = column
        self._value = value

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed."""
        return self.commits.latest().version

    def exists(self) -> bool:
        return self.version() > 0

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {name for (name,) in df.select(self._value()).distinct().collect()}

    def read(self, scope: Scope = None, version: int | None = None) -> DataFrame:
        """Read all partitions or those in ``scope``, as of ``version`` (latest by default)."""
        commit = self.commits.get(version)
        paths = [
            path for name, path in commit.data.items() if scope is None or name in scope
        ]
        return self.commits.read(commit.schema, paths)

    def stage(self, df: DataFrame, scope: Scope = None) -> StagedWrite:
        """Stage ``df`` to replace the partitions in ``scope`` (all by default)."""
        return self._stage(df, scope, self.commits.latest())

    def _stage(self, df: DataFrame, scope: Scope, base: Commit) -> StagedWrite:
        target = self.commits.data_folder(base)
        schema = df.schema.jsonValue()
        partitioned_df = repartition_for_write(
            df.withColumn(self._column, self._value()), self._column
        )
        partitioned_df.write.partitionBy(self._column).parquet(target.path)
        written = {
            partition.name.partition("=")[2]: f"{target.name}/{partition.name}"
            for partition in list_partition_folders(target, self._column, None)
        }
        unchanged = {}
        if scope is not None:
            if out_of_scope := written.keys() - set(scope):
                raise ValueError(
                    f"there are rows for {min(out_of_scope)}, which is not to be replaced"
                )
            unchanged = {
                name: path for name, path in base.data.items() if name not in scope
            }
        commit = partial(self.commits.add, base, schema, unchanged | written)
        return StagedWrite(self.commits.read(schema, written.values()), commit)

    def write(self, df: DataFrame, scope: Scope = None, **metadata: Any) -> Commit:
        """Stage and commit ``df``."""
        return self.stage(df, scope).commit(**metadata)

    def merge(
        self, changes_df: DataFrame, merge_fn: Combine, **metadata: Any
    ) -> Commit:
        """Merge the materialized ``changes_df`` into the table, reading only affected partitions.

        If another job commits concurrently, this merge fails instead of overwriting its changes.
        """
        base = self.commits.latest()
        scope = self.partitions_of(changes_df)
        existing_df = (
            self.read(scope, base.version) if base.version else changes_df.limit(0)
        )
        return self._stage(merge_fn(existing_df, changes_df), scope, base).commit(
            **metadata
        )

    def restore(self, version: int) -> Commit:
        """Commit a new version identical to an earlier one, e.g. to roll back a bad load."""
        base = self.commits.latest()
        target = self.commits.get(version)
        return self.commits.add(base, target.schema, target.data, restored=version)

    def differing(
        self, from_version: int, to_version: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of two versions, reading only the partitions that they do not share."""
        old = self.commits.get(from_version)
        new = self.commits.get(to_version)
        scope = {name for name, _ in old.data.items() ^ new.data.items()}
        return self.read(scope, old.version), self.read(scope, new.version)

    def expired(self, keep: int) -> list[Folder]:
        """List data folders unreferenced by the last ``keep`` versions. They are not deleted."""
        latest = self.version()
        retained = map(
            self.commits.get, range(max(latest - max(keep, 1), 0) + 1, latest + 1)
        )
        referenced = {
            path.partition("/")[0]
            for commit in retained
            for path in commit.data.values()
        }
        return self.commits.folders_besides(referenced)
