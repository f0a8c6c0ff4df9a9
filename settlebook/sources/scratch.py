"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from settlebook.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="settlebook-")


def shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Folder(spark, _local_temp_folder())


def create_unique_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named subfolder of the shared folder. It does not exist on disk yet."""
    return shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a temporary folder that is deleted when the application exits."""
    folder = create_unique_folder(spark, purpose)
    folder.create()
    file_system, hadoop_path = _resolve_hadoop_path(folder)
    file_system.deleteOnExit(hadoop_path)
    return folder


def _resolve_hadoop_path(folder: Folder):
    """Return the underlying Hadoop file system and resolved path of an existing folder."""
    path = getattr(folder.spark._jvm, "org.apache.hadoop.fs.Path")(folder.address())
    return path.getFileSystem(folder.spark._jsc.hadoopConfiguration()), path


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the output folder at ``path``, or a uniquely named one if no path is given."""
    return Folder(spark, path) if path else create_unique_folder(spark, "output")


def materialize(rows: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write ``rows`` to Parquet and read it back, to avoid recomputation or truncate lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    The files are kept until the application exits; use ``ScratchSpace`` to delete them sooner.
    """
    return _stored(rows, create_temp_folder(rows.sparkSession, purpose))


def _stored(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path, mode="append", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


class ScratchSpace:
    """Manages temporary tables, deleting them when freed or when the ``with`` block exits or fails.

    This lets a loop store only two iterations at a time, however many it runs. Results needed after
    the block must be saved with the module-level ``materialize`` before the block exits.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Folder] = {}
        self._made: list[Folder] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in list(self._made):
            self._remove(folder)

    def materialize(self, rows: DataFrame, purpose: str = "rows") -> DataFrame:
        """Materialize ``rows`` in a new temporary folder owned by this scratch space."""
        folder = create_temp_folder(rows.sparkSession, purpose)
        self._made.append(folder)
        table = _stored(rows, folder)
        self._folders[table] = folder
        return table

    def free(self, table: DataFrame) -> None:
        """Delete a table whose dependents are all materialized. Ignore tables created elsewhere."""
        if folder := self._folders.pop(table, None):
            self._remove(folder)

    def advance(
        self, table: DataFrame, rows: DataFrame, purpose: str = "rows"
    ) -> DataFrame:
        """Materialize ``rows``, then free ``table``, which must have no other pending readers."""
        next_table = self.materialize(rows, purpose)
        self.free(table)
        return next_table

    def _remove(self, folder: Folder) -> None:
        self._made.remove(folder)
        file_system, hadoop_path = _resolve_hadoop_path(folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to clean up shuffle files as each query finishes.

    Spark otherwise waits until the query plans are garbage collected, which may take half an hour.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
