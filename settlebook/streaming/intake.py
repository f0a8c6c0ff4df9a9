"""Streaming ingestion of statement files and deduplication of statement lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlebook.functions.money import MONEY, total
from settlebook.functions.names import batch_folder
from settlebook.operators.amounts import parse_statement_amounts
from settlebook.operators.keyed import look_up
from settlebook.operators.statement import deduplicate_lines
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.sources import delimited, statement_files
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import SCHEMAS
from settlebook.sources.tables import (
    PartitionedTable,
    Scope,
    repartition_for_write,
    list_partition_folders,
    save,
)
from settlebook.streaming.common import AVAILABLE_NOW, Trigger, start_foreach_batch
from settlebook.terms import BATCH

CONSOLIDATED = "consolidated_statement"
QUARANTINE = "quarantine/statements"
DISTINCT_LINES = "distinct_lines"

_SETTLEMENT = (*BATCH, "settlement_id")


def _write_micro_batch(lines_df: DataFrame, table: Folder, micro_batch_id: int) -> None:
    """Write lines partitioned by batch and micro-batch ID, so a replay overwrites its own files."""
    partition_cols = {"batch": batch_folder(), "delivery": F.lit(micro_batch_id)}
    writer = repartition_for_write(
        lines_df.withColumns(partition_cols), "batch"
    ).write.partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").parquet(table.path, "overwrite")


def start_ingestion(
    files_df: DataFrame,
    folder: Folder,
    trigger: Trigger = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Append lines from incoming files to the consolidated statement and quarantine rejects."""
    table = folder / CONSOLIDATED

    def ingest_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        parsed_df = statement_files.parse_statement_files(micro_batch_df, rules)
        records_df = save(
            delimited.clear_well_formed_text(parsed_df), table / "_arriving"
        )
        save(
            delimited.get_rejected_records(records_df),
            folder / QUARANTINE / f"delivery={micro_batch_id}",
        )
        _write_micro_batch(
            statement_files.consolidate(records_df), table, micro_batch_id
        )

    return [
        start_foreach_batch(files_df, folder, CONSOLIDATED, trigger, ingest_micro_batch)
    ]


def read_distinct_lines(folder: Folder, scope: Scope = None) -> DataFrame:
    """Read the raw lines written by ``start_deduplication``, each with its micro-batch ID.

    They can be used in a close like any statement. With ``scope``, only those batches' files are
    listed.
    """
    table = folder / DISTINCT_LINES
    schema = f"{SCHEMAS['statement_lines']}, batch string, delivery bigint"
    paths = [
        partition.path for partition in list_partition_folders(table, "batch", scope)
    ]
    return folder.spark.read.load(paths, "parquet", schema, basePath=table.path).drop(
        "batch"
    )


def start_deduplication(
    statement_df: DataFrame, folder: Folder, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append incoming lines to a table, dropping duplicates of lines already seen.

    Duplicates can arrive arbitrarily late, so a state store would grow without bound. Lines are
    deduplicated against the output table instead. It is partitioned by batch, so a micro-batch
    reads only the partitions that it has lines for.
    """
    table = folder / DISTINCT_LINES
    settlement_hash = F.xxhash64(*_SETTLEMENT).alias("settlement")

    def append_new_lines(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        keys_df = save(
            micro_batch_df.select(*_SETTLEMENT).distinct(), table / "_arriving"
        )
        existing_df = read_distinct_lines(
            folder, PartitionedTable(table).partitions_of(keys_df)
        )
        previous_df = existing_df.where(F.col("delivery") < micro_batch_id).select(
            "*", settlement_hash
        )
        seen_df = look_up(
            previous_df, keys_df.select(settlement_hash), ["settlement"], "left_semi"
        )
        _write_micro_batch(
            deduplicate_lines(micro_batch_df, seen_df), table, micro_batch_id
        )

    return [
        start_foreach_batch(
            statement_df, folder, DISTINCT_LINES, trigger, append_new_lines
        )
    ]


def _control_totals(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    line_count = F.count("*").alias("line_count")
    return lines_df.groupBy(*group_cols).agg(
        line_count, total("amount"), total("total_amount", "payout")
    )


def summarize_received_files(folder: Folder) -> DataFrame:
    """Return the line count, amount and payout per file ingested by ``start_ingestion``."""
    reader = folder.spark.read.schema(
        f"path string, batch_label string, country string, amount {MONEY}, total_amount {MONEY}"
    )
    return _control_totals(
        reader.parquet((folder / CONSOLIDATED).path), ["path", *BATCH]
    )


def summarize_distinct_settlements(folder: Folder) -> DataFrame:
    """Return the line count, amount and payout per settlement after ``start_deduplication``."""
    return _control_totals(
        parse_statement_amounts(read_distinct_lines(folder)), _SETTLEMENT
    )
