"""Task-level dataset I/O in a shared folder, for formats that have no Spark writer.

Each task writes one file atomically. Once all tasks finish, the file names and sizes they reported
are written to a manifest. Readers reject a folder whose manifest is missing or does not match its
contents, because a missing file would otherwise silently produce incomplete or incorrect results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from settlebook.sources.folders import Folder
from settlebook.sources.task_files import create_file, get_executor_path
from settlebook.tasks import Batches, map_batches

_STARTED_FILE = "_started.json"
_MANIFEST_FILE = "_manifest.json"


class IncompleteDataset(FileNotFoundError):
    """Raised when a dataset's manifest is missing or does not match its files."""


def write_dataset(
    df: DataFrame,
    path: str,
    suffix: str,
    write: Callable[[pa.NativeFile, Batches], int],
    notes: Mapping[str, Any] | None = None,
) -> int:
    """Write one file per non-empty partition using ``write``, and sum the counts it returns.

    The folder must be new, be empty or contain an interrupted write with the same suffix. Leftover
    files that are not overwritten stay in place, and the manifest tells readers to skip them.
    ``notes`` maps file names to JSON metadata to save alongside the data files.
    """
    folder = Folder(df.sparkSession, path)
    was_interrupted = (
        folder.read_note(_STARTED_FILE) == suffix
        and folder.read_note(_MANIFEST_FILE) is None
    )
    if folder.names() and not was_interrupted:
        raise FileExistsError(f"{path} is not empty")
    for name, metadata in {_STARTED_FILE: suffix, **(notes or {})}.items():
        folder.write_note(name, metadata)
    base_path = get_executor_path(folder)

    def write_partition(batches: Batches) -> Batches:
        non_empty_batches = (batch for batch in batches if batch.num_rows)
        if first := next(non_empty_batches, None):
            # A task retry uses the same file name, so it overwrites the previous attempt's output.
            name = f"part-{TaskContext.get().partitionId():08}{suffix}"
            with create_file(f"{base_path}/{name}") as file:
                n_items = write(file, chain([first], non_empty_batches))
                size = file.tell()
            yield pa.record_batch({"name": [name], "size": [size], "items": [n_items]})

    file_stats = map_batches(
        df, write_partition, "name string, size long, items long"
    ).collect()
    sizes = {name: size for name, size, _ in file_stats}
    orphan_files = [
        name
        for name in folder.names()
        if name.startswith("part-") and name not in sizes
    ]
    folder.write_note(_MANIFEST_FILE, {"sizes": sizes, "abandoned": orphan_files})
    return sum(n_items for _, _, n_items in file_stats)


def get_validated_paths(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Validate a dataset against its manifest and return paths covering only committed files."""
    folder = Folder(spark, path)
    if (manifest := folder.read_note(_MANIFEST_FILE)) is None:
        raise IncompleteDataset(f"no write to {path} has finished")
    orphan_files = set(manifest["abandoned"])
    mismatched_files = {
        name for name, _ in folder.sizes().items() ^ manifest["sizes"].items()
    }
    if invalid_files := [
        name for name in mismatched_files - orphan_files if name.endswith(suffix)
    ]:
        raise IncompleteDataset(
            f"in {path}, {min(invalid_files)} is missing, extra or of another size"
        )
    base_path = get_executor_path(folder)
    return (
        [f"{base_path}/{name}" for name in manifest["sizes"]]
        if orphan_files
        else [base_path]
    )


def list_files(
    spark: SparkSession, path: str, suffix: str, foreign: bool = False
) -> DataFrame:
    """Return the path and length of each file in a dataset.

    If ``foreign`` is set and ``write_dataset`` has never written to the path, all files with the
    suffix are listed recursively. Their completeness cannot be verified.
    """
    folder = Folder(spark, path)
    should_validate = (
        not foreign or folder.holds(_STARTED_FILE) or folder.holds(_MANIFEST_FILE)
    )
    paths = get_validated_paths(spark, path, suffix) if should_validate else [path]
    options = {"pathGlobFilter": f"*{suffix}", "recursiveFileLookup": "true"}
    return spark.read.load(paths, "binaryFile", **options).select("path", "length")
