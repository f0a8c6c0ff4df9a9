"""Output tables stored as plain Parquet folders, with idempotent writes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from settlebook.functions.names import batch_folder, period_folder
from settlebook.session import run_concurrently
from settlebook.sources.folders import Folder, StagingArea

# The partition values that a write covers. None means all partitions.
Scope = Collection[str] | None

# Up to this input size, a single task can write a whole partition regardless of skew.
SMALL_INPUT_BYTES = 16 << 20

# Maps each partition folder to its new file names and their staged paths.
StagedFiles = Mapping[str, Mapping[str, str]]

_SWAP_MANIFEST = "_exchange.json"


def list_data_files(folder: Folder) -> list[str]:
    """List the names in a folder, excluding those that Spark treats as hidden."""
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def check_replaceable(folder: Folder, allowed_names: Collection[str] = ()) -> list[str]:
    """Return the files that a write would replace, and raise if any is not a previous output."""
    names = list_data_files(folder)
    for name in names:
        if not name.startswith("part-") and name not in allowed_names:
            raise FileExistsError(
                f"cannot replace {folder.path}, because it also holds {name}"
            )
    return names


def save(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    check_replaceable(folder)
    rows.write.mode("overwrite").parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def repartition_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Repartition so that a small partition yields one file and a large one is split across tasks.

    The rebalance hint does that, but would write all files of a small table in a single task.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    if sum(int(str(size)) for size in sizes) <= SMALL_INPUT_BYTES:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, column
        )
    return rows.hint("rebalance", column)


def list_partition_folders(folder: Folder, column: str, scope: Scope) -> list[Folder]:
    """List the existing partition folders in ``scope``."""
    values = (
        name.partition("=")[2]
        for name in folder.names()
        if name.startswith(f"{column}=")
    )
    return [
        folder / f"{column}={value}"
        for value in values
        if scope is None or value in scope
    ]


def write_nothing(partition: Folder) -> None:
    """Truncate a partition by overwriting it with no rows, then removing the empty files."""
    partition.spark.range(0).write.mode("overwrite").parquet(partition.path)
    for file_name in partition.names():
        partition.discard(file_name)


def swap_partition_files(
    folder: Folder,
    staging: StagingArea,
    drafts: StagedFiles,
    earlier: Mapping[str, list[str]],
) -> None:
    """Replace each partition's ``earlier`` files by renaming its staged files into place.

    A partition is truncated first if it has a file that no staged file overwrites. In that case a
    manifest is written beforehand and the staged files are retained on failure, so that
    ``recover_interrupted_swap`` can commit them.
    """
    if to_clear := _partitions_to_clear(earlier, drafts):
        staging.is_pledged = True
        manifest = {
            "staging": staging.folder.name,
            "drafts": drafts,
            "earlier": earlier,
        }
        folder.write_note(_SWAP_MANIFEST, manifest)
    _commit_staged_files(folder, staging, drafts, to_clear)
    if to_clear:
        folder.write_note(_SWAP_MANIFEST, None)
        staging.is_pledged = False


def recover_interrupted_swap(folder: Folder) -> None:
    """Complete an interrupted ``swap_partition_files`` call, if there was one.

    Its hidden staging folder is left behind and can be deleted afterwards.
    """
    if not (manifest := folder.read_note(_SWAP_MANIFEST)):
        return
    staging = StagingArea(Folder(folder.spark, folder.address()), manifest["staging"])
    staged = manifest["drafts"]
    existing = {}
    pending = {}
    for partition, files in staged.items():
        allowed_names = [*files, *manifest["earlier"].get(partition, ())]
        existing[partition] = check_replaceable(folder / partition, allowed_names)
        pending[partition] = {
            name: path for name, path in files.items() if staging.folder.holds(path)
        }
    # Do not truncate a partition with missing staged files: its existing files are the only copy.
    fully_staged = {
        partition for partition in staged if pending[partition] == staged[partition]
    }
    _commit_staged_files(
        folder, staging, pending, _partitions_to_clear(existing, staged) & fully_staged
    )
    folder.write_note(_SWAP_MANIFEST, None)


def _partitions_to_clear(
    existing: Mapping[str, list[str]], drafts: StagedFiles
) -> set[str]:
    return {
        partition
        for partition, names in existing.items()
        if set(names) - drafts[partition].keys()
    }


def _commit_staged_files(
    folder: Folder, staging: StagingArea, drafts: StagedFiles, to_clear: set[str]
) -> None:
    def commit_partition(partition: str) -> None:
        if partition in to_clear:
            write_nothing(folder / partition)
        for name, staged_path in drafts[partition].items():
            staging.publish(staged_path, f"{partition}/{name}")

    run_concurrently(
        folder.spark, (partial(commit_partition, partition) for partition in drafts)
    )


def overwrite_partitions(
    rows: DataFrame,
    folder: Folder,
    column: str,
    scope: Scope,
    writer_factory: Callable[[DataFrame], DataFrameWriter],
    allowed_names: Collection[str] = (),
) -> None:
    """Overwrite the partitions in ``scope`` with ``rows``, leaving the others unchanged.

    A partition may contain Spark part files and files in ``allowed_names``; any other file aborts
    the write. Dynamic partition overwrite only replaces partitions that have new rows, so those
    that become empty are truncated separately.
    """
    partitions = list_partition_folders(folder, column, scope)
    existing_files = [
        check_replaceable(partition, allowed_names) for partition in partitions
    ]

    writer = (
        writer_factory(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(column).save(folder.path)

    stale = (
        part
        for part, files in zip(partitions, existing_files)
        if files and part.holds(files[0])
    )
    run_concurrently(
        folder.spark, (partial(write_nothing, partition) for partition in stale)
    )


class PartitionedTable:
    """A Parquet table partitioned by batch or by another expression.

    The partition column is only used for folder names. It is derived on write and dropped on read,
    so rows round-trip unchanged.
    """

    _FORMAT = "parquet"
    _OPTIONS: Mapping[str, str | bool] = {}
    _SCHEMA_NOTE = "_schema.json"

    def __init__(
        self,
        folder: Folder,
        column: str = "batch",
        value: Callable[[], Column] = batch_folder,
    ):
        self.folder = folder
        self.column = column
        self._value = value

    def exists(self) -> bool:
        """Return whether a write to the table has ever completed."""
        return self.folder.read_note(self._SCHEMA_NOTE) is not None

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {name for (name,) in rows.select(self._value()).distinct().collect()}

    def read(self, scope: Scope = None) -> DataFrame:
        """Read the table, or only the partitions in ``scope`` without listing files in the rest."""
        recover_interrupted_swap(self.folder)
        schema = self.folder.read_note(self._SCHEMA_NOTE)
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        read_schema = StructType.fromJson(schema).add(self.column, "string")
        paths = [
            partition.path
            for partition in list_partition_folders(self.folder, self.column, scope)
        ]
        reader = self.folder.spark.read.options(
            basePath=self.folder.path, **self._OPTIONS
        )
        return reader.load(paths, self._FORMAT, read_schema).drop(self.column)

    def write(self, rows: DataFrame, scope: Scope = None) -> PartitionedTable:
        """Overwrite the partitions in ``scope`` with ``rows``."""
        recover_interrupted_swap(self.folder)
        overwrite_partitions(
            self._placed(rows), self.folder, self.column, scope, self._writer
        )
        self._note_schema(rows)
        return self

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self._FORMAT).options(**self._OPTIONS)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return repartition_for_write(
            rows.withColumn(self.column, self._value()), self.column
        )

    def _note_schema(self, rows: DataFrame) -> None:
        if self.folder.read_note(self._SCHEMA_NOTE) != rows.schema.jsonValue():
            self.folder.write_note(self._SCHEMA_NOTE, rows.schema.jsonValue())

    def rewrite(self, rows: DataFrame, scope: Collection[str]) -> None:
        """Like ``write``, but safe when ``rows`` is derived from this table.

        The rows are written once to a staging folder and the files are renamed into place. If the
        job is interrupted, the next ``read`` completes the swap, so no data is lost or left
        partially replaced. This suits outputs that other tools read as plain folders; a
        ``VersionedTable`` also retains history and does not affect concurrent readers.
        """
        if not self.exists():
            self.write(rows, scope)
        elif scope:
            recover_interrupted_swap(self.folder)
            partitions = list_partition_folders(self.folder, self.column, scope)
            existing = {
                partition.name: check_replaceable(partition) for partition in partitions
            }
            with self.folder.staging() as staging:
                staged = dict.fromkeys(existing, {}) | self._draft(
                    rows, staging.folder / "rows"
                )
                self._note_schema(rows)
                swap_partition_files(self.folder, staging, staged, existing)

    def _draft(self, rows: DataFrame, folder: Folder) -> StagedFiles:
        self._writer(self._placed(rows)).partitionBy(self.column).save(folder.path)
        return {
            partition.name: {
                name: f"{folder.name}/{partition.name}/{name}"
                for name in list_data_files(partition)
            }
            for partition in list_partition_folders(folder, self.column, None)
        }

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace the existing rows that match ``keys_df`` with ``rows``.

        This covers upserts and deletes, and is idempotent. The keys must determine the partition,
        and only their partitions are rewritten.
        """
        if not self.exists():
            self.write(rows)
            return
        scope = self.partitions_of(keys_df)
        unmatched_df = self.read(scope).join(keys_df, keys_df.columns, "left_anti")
        self.rewrite(rows.unionByName(unmatched_df), scope)


class CsvTable(PartitionedTable):
    """A partitioned table of UTF-8 CSV files with headers, for use by other tools."""

    _FORMAT = "csv"
    _OPTIONS = {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    _SCHEMA_NOTE = "_csv_schema.json"


def table_by_period(folder: Folder) -> PartitionedTable:
    """Return a table partitioned by period, for outputs too small to justify a file per batch."""
    return PartitionedTable(folder, "period", period_folder)
