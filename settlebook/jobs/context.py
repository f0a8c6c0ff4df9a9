"""Shared helpers for reading job inputs and writing job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.plans.close import Close, CloseOptions
from settlebook.sources.inputs import Inputs
from settlebook.sources.scratch import resolve_output_folder
from settlebook.sources.statement_files import parse_statement_files
from settlebook.sources.tables import PartitionedTable


def open_close(spark: SparkSession, data_dir: str, **options: bool) -> Close:
    """Create a ``Close`` covering all batches in the input tables under ``data_dir``."""
    return Close(Inputs(spark, data_dir), CloseOptions(**options))


def statement_records(inputs: Inputs) -> DataFrame:
    """Parse the incoming statement files into records."""
    return parse_statement_files(inputs["statement_files"], inputs.rules)


def write_by_batch(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>``, partitioned by batch, and read the table back."""
    table = PartitionedTable(resolve_output_folder(df.sparkSession, output_dir) / name)
    return table.write(df).read()
