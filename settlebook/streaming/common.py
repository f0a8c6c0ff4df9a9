"""Helpers for reading input streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from settlebook.sources import delimited
from settlebook.sources.commits import CommitLog
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import SCHEMAS

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]

# Process all available data, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def read_table_stream(
    spark: SparkSession, name: str, folder: str, **options: Any
) -> DataFrame:
    """Stream an input table from the Parquet files arriving in a folder."""
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(folder)


def read_file_stream(
    spark: SparkSession, folder: str, pattern: str = "*.txt"
) -> DataFrame:
    """Stream files from a folder recursively, one row per file, regardless of file age."""
    reader = spark.readStream.format("binaryFile").schema(delimited.BINARY_FILE_SCHEMA)
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": pattern,
        "maxFileAge": "36500d",
    }
    return delimited.as_delivered_files(reader.options(**options).load(folder))


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def needs_commit(commit_log: CommitLog, micro_batch_id: int) -> bool:
    """Return whether a table that commits every micro-batch has yet to commit this one.

    Raises if the ID is neither the last committed nor the next expected, e.g. when the table or the
    stream's checkpoint was lost. Continuing would drop or double-count rows.
    """
    expected_id = commit_log.latest().facts.get("delivery", -1) + 1
    if micro_batch_id not in (expected_id - 1, expected_id):
        raise ValueError(
            f"{commit_log.folder.path} is out of step with the stream's checkpoint: "
            f"it expects delivery {expected_id}, not {micro_batch_id}"
        )
    return micro_batch_id == expected_id


def _writer(
    df: DataFrame, folder: Folder, name: str, trigger: Trigger
) -> DataStreamWriter:
    checkpoint = folder / "_checkpoints" / name
    return df.writeStream.option("checkpointLocation", checkpoint.path).trigger(
        **trigger
    )


def start_parquet_sink(
    df: DataFrame, folder: Folder, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``<folder>/<name>``."""
    return _writer(df, folder, name, trigger).start(
        (folder / name).path, format="parquet"
    )


def start_foreach_batch(
    df: DataFrame,
    folder: Folder,
    name: str,
    trigger: Trigger,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``handler`` with the updated rows and the ID of each micro-batch.

    The last micro-batch may be replayed after a restart, so ``handler`` must be idempotent.
    """
    return (
        _writer(df, folder, name, trigger)
        .outputMode("update")
        .foreachBatch(handler)
        .start()
    )
