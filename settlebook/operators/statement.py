"""Clean the concatenated statement files and summarize their batches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import month_index_from_label
from settlebook.functions.money import total
from settlebook.operators.amounts import parse_statement_amounts
from settlebook.operators.keyed import with_column_no_pushdown
from settlebook.terms import BATCH, STATEMENT_FIELDS

_DEDUP_KEY = (*BATCH, "line_no", *STATEMENT_FIELDS)


def drop_repeated_headers(statement: DataFrame) -> DataFrame:
    """Drop header rows repeated by concatenated files, keeping rows with a null settlement id."""
    return statement.where(~F.col("settlement_id").eqNullSafe("settlement-id"))


def deduplicate_lines(
    statement: DataFrame, existing_lines: DataFrame | None = None
) -> DataFrame:
    """Deduplicate raw lines by batch, line number and content, keeping the first occurrence.

    A re-downloaded file repeats lines at the same line numbers, whereas a legitimate repeat charge
    has a different line number. Raw lines already in ``existing_lines`` are also dropped.
    """
    # Struct comparison is null-safe; the leading hash is only a performance optimization.
    key_columns = [
        F.xxhash64(*_DEDUP_KEY).alias("hash"),
        F.struct(*_DEDUP_KEY).alias("line"),
    ]
    first_occurrence = F.min(F.struct("row_seq", "file_name")).alias("first")
    lines = drop_repeated_headers(statement).groupBy(*key_columns).agg(first_occurrence)
    if existing_lines is not None:
        lines = lines.join(
            existing_lines.select(*key_columns), ["hash", "line"], "left_anti"
        )
    return lines.select("first.*", "line.*")


def parse_statement_lines(statement: DataFrame) -> DataFrame:
    """Drop repeated headers from a raw statement and parse its amounts as decimals."""
    return parse_statement_amounts(drop_repeated_headers(statement))


def filter_valid_amounts(lines: DataFrame) -> DataFrame:
    """Keep lines whose amount was parsed successfully."""
    return lines.where(F.col("amount").isNotNull())


def select_batches(df: DataFrame, batches: Collection[tuple[str, str]]) -> DataFrame:
    """Filter to the given (batch_label, country) pairs."""
    batch_keys = [F.array(F.lit(label), F.lit(country)) for label, country in batches]
    # Only the label predicate can be pushed down to the Parquet scan for data skipping.
    label_filter = F.col("batch_label").isin([label for label, _ in batches])
    return df.where(label_filter & F.array(*BATCH).isin(batch_keys))


def with_month(batch_totals: DataFrame) -> DataFrame:
    """Add month to batch-level aggregates, dropping batches whose label has no month."""
    return with_column_no_pushdown(
        batch_totals, "month", month_index_from_label()
    ).where("month IS NOT NULL")


def attach_region(df: DataFrame, market_regions: DataFrame) -> DataFrame:
    """Add region_path, which is null for countries missing from ``market_regions``."""
    return df.join(market_regions.select("country", "region_path"), "country", "left")


def payout_totals(lines: DataFrame) -> DataFrame:
    """Return each batch's payout, first line's currency, settlement count and line count."""
    # Group by currency instead of aggregating it, so the large first pass stays a hash aggregate.
    subtotals = lines.groupBy(*BATCH, "settlement_id", "currency").agg(
        total("total_amount", "payout"),
        F.min("row_seq").alias("row_seq"),
        F.count("*").alias("line_count"),
    )
    return subtotals.groupBy(*BATCH).agg(
        total("payout"),
        F.min_by("currency", "row_seq").alias("currency"),
        F.count_distinct("settlement_id").alias("settlement_count"),
        F.sum("line_count").alias("line_count"),
    )
