"""Read marketplace settlement statements, delivered as tab-separated ISO-8859-15 files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.names import batch_of_path
from settlebook.operators.amounts import parse_statement_amounts
from settlebook.operators.statement import drop_repeated_headers
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.sources import delimited
from settlebook.sources.delimited import COMMA_SEPARATED, TAB_SEPARATED
from settlebook.terms import BATCH, STATEMENT_FIELDS

STATEMENT_SUFFIX = ".txt"
CONSOLIDATED_COLUMNS = ("path", "line_no", *BATCH, *STATEMENT_FIELDS)

_HEADERS = {name: name.replace("_", "-") for name in STATEMENT_FIELDS}


def _batch_columns(rules: Rules, fallback: tuple[str, str] | None) -> dict[str, Column]:
    batch_columns = batch_of_path("path", rules)
    if fallback is None:
        return batch_columns
    defaults = zip(BATCH, fallback, strict=True)
    return {
        name: F.coalesce(batch_columns[name], F.lit(value)) for name, value in defaults
    }


def parse_statement_files(
    files: DataFrame,
    rules: Rules = DEFAULT_RULES,
    fallback_batch: tuple[str, str] | None = None,
) -> DataFrame:
    """Parse the statements in a table or stream of files into records with batch columns.

    Files outside a batch folder use ``fallback_batch``, a (batch_label, country) tuple, or get
    nulls if it is not set.
    """
    statements = files.where(F.col("path").endswith(STATEMENT_SUFFIX))
    batch_columns = _batch_columns(rules, fallback_batch)
    return delimited.parse_files(
        statements, TAB_SEPARATED, _HEADERS, of_path=batch_columns
    )


def parse_consolidated_files(
    files: DataFrame,
    rules: Rules = DEFAULT_RULES,
    fallback_batch: tuple[str, str] | None = None,
) -> DataFrame:
    """Like ``parse_statement_files``, for statements that another tool combined into CSV files."""
    batch_columns = _batch_columns(rules, fallback_batch)
    return delimited.parse_files(
        files, COMMA_SEPARATED, _HEADERS, of_path=batch_columns
    )


def read_statement_folder(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    fallback_batch: tuple[str, str] | None = None,
) -> DataFrame:
    """Recursively read the statements in a folder and parse them with ``parse_statement_files``."""
    files = delimited.read_files(spark, folder, f"*{STATEMENT_SUFFIX}")
    return parse_statement_files(files, rules, fallback_batch)


def extract_raw_lines(records: DataFrame) -> DataFrame:
    """Extract statement lines from parsed records, leaving amounts as strings."""
    lines = drop_repeated_headers(delimited.filter_well_formed(records))
    return lines.withColumnRenamed("record_no", "line_no")


def consolidate(records: DataFrame) -> DataFrame:
    """Extract typed statement lines from parsed records."""
    return parse_statement_amounts(
        extract_raw_lines(records).select(*CONSOLIDATED_COLUMNS, "modified_at")
    )
