"""Helpers for running this library's code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlebook.sources.scratch import create_temp_folder

Batches = Iterable[pa.RecordBatch]

_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors when it runs from a source folder.

    If it was imported from an archive, it has already been distributed through ``--py-files``.
    """
    package = Path(__file__).parent
    if package.is_dir():
        with _SHIP_LOCK:
            _ship_once(spark, package)


@cache
def _ship_once(spark: SparkSession, package: Path) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = create_temp_folder(spark, "library")
    archive_name = f"{folder.name}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / archive_name).path)


def map_batches(
    df: DataFrame, map_fn: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this library to the executors, then apply ``map_fn`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(map_fn, schema)
