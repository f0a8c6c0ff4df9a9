"""Parse delimited text files into numbered records with named fields.

Spark's CSV source matches columns across files by position rather than by name, and it cannot
number records, skip title rows, or split a file with quoted line breaks. Our inputs need all four.

Files in a folder are read in splits, and their records are parsed and numbered without being
shuffled; see ``file_splits``. A file stored as a row of a table or stream is already in a single
task, which splits it into records. Those are shuffled once, in blocks, to distribute field parsing
across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.operators.keyed import with_column_no_pushdown
from settlebook.session import get_shuffle_partitions
from settlebook.sources import file_splits

# Maps each output column to its header name or 1-based position.
ColumnMapping = Mapping[str, str | int]

BLOCK_RECORDS = 8192

# The eight characters in which ISO-8859-1, which Spark can decode, differs from ISO-8859-15.
_LATIN_1 = "¤¦¨´¸¼½¾"
_LATIN_9 = "€ŠšŽžŒœŸ"

# An unclosed quoted field extends to the end of the text.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def decode_latin_9(content: Column) -> Column:
    """Decode ISO-8859-15 bytes to a string."""
    text = F.decode(content, "ISO-8859-1")
    for latin_1_char, latin_9_char in zip(_LATIN_1, _LATIN_9, strict=True):
        text = F.replace(text, F.lit(latin_1_char), F.lit(latin_9_char))
    return text


@dataclass(frozen=True)
class Dialect:
    """Defines how to decode bytes, split them into records and fields, and unquote the fields."""

    records: Callable[[Column], Column]
    fields: Callable[[Column], Column]
    unquote: Callable[[Column], Column]
    has_quotes: bool = True
    decode: Callable[[Column], Column] = decode_latin_9

    def records_of(self, content: Column) -> Column:
        """Decode binary content and split it into records, skipping empty lines."""
        return F.array_remove(self.records(self.decode(content)), "")

    def text_of(self, record: str) -> Column:
        """Decode the named binary record column, stripping a trailing carriage return."""
        length = F.length(record) - F.endswith(record, F.lit(b"\r")).cast("int")
        return self.decode(F.substring(record, 1, length))


def _split_csv_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"), 0)


def _split_csv_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD})"), 1
    )


def _csv_unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


COMMA_SEPARATED = Dialect(_split_csv_records, _split_csv_fields, _csv_unquote)
TAB_SEPARATED = Dialect(
    records=lambda text: F.split(text, r"\r?\n"),
    fields=lambda record: F.split(record, "\t"),
    unquote=lambda field: field,
    has_quotes=False,
)
UTF8_CSV = replace(COMMA_SEPARATED, decode=lambda content: content.cast("string"))


def as_delivered_files(binary_files: DataFrame) -> DataFrame:
    """Select path, modified_at and content from Spark's binaryFile source."""
    return binary_files.select(
        "path", F.col("modificationTime").alias("modified_at"), "content"
    )


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the files whose names match a glob pattern, as input to ``parse_files``.

    Files can be any size, since each row holds only the path, modified_at and source location.
    """
    return file_splits.list_files(spark, folder, pattern)


def with_layout(
    headers: DataFrame, dialect: Dialect, columns: ColumnMapping
) -> DataFrame:
    """Replace ``header`` with ``width`` (its field count) and ``places`` (column positions).

    ``places`` holds the 1-based position of each entry in ``columns``, or 0 if it is missing.
    """
    positions = [
        F.lit(source) if isinstance(source, int) else F.array_position("header", source)
        for source in columns.values()
    ]
    # If width were nullable, Spark would push a null check down to the scan and reparse each file.
    width = F.coalesce(F.size("header"), F.lit(0))
    return (
        headers.withColumn(
            "header", F.transform(dialect.fields(F.col("header")), dialect.unquote)
        )
        .withColumns({"width": width, "places": F.array(*positions).cast("array<int>")})
        .drop("header")
    )


def with_fields(
    records: DataFrame, dialect: Dialect, columns: ColumnMapping
) -> DataFrame:
    """Extract ``columns`` from records using their layout columns, and add an ``overlong`` flag.

    Empty and missing fields are null. A record is overlong if it has more fields than its header.
    """
    field_columns = {
        name: F.nullif(
            dialect.unquote(F.expr(f"get(fields, places[{index}] - 1)")), F.lit("")
        )
        for index, name in enumerate(columns)
    }
    return (
        with_column_no_pushdown(records, "fields", dialect.fields(F.col("record")))
        .withColumns({**field_columns, "overlong": F.size("fields") > F.col("width")})
        .drop("fields", "places", "width")
    )


def parse_files(
    files: DataFrame,
    dialect: Dialect,
    columns: ColumnMapping,
    title_records: int = 0,
    of_path: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Parse files into one row per record after the header.

    ``files`` must have a content column or come from ``read_files``. Each output row has path,
    modified_at, the path-derived columns in ``of_path``, record_no (1-based), record (the raw
    text), the fields in ``columns``, and overlong.
    """

    def parse_headers(headers: DataFrame) -> DataFrame:
        return with_layout(headers.withColumns(dict(of_path or {})), dialect, columns)

    def parse_binary_headers(headers: DataFrame) -> DataFrame:
        return parse_headers(headers.withColumn("header", dialect.text_of("header")))

    skip_rows = title_records + 1
    if "content" in files.columns:
        return with_fields(
            _parse_content_records(files, dialect, skip_rows, parse_headers),
            dialect,
            columns,
        )
    binary_records = file_splits.read_numbered_records(
        files, dialect.has_quotes, skip_rows, parse_binary_headers
    )
    metadata_columns = binary_records.drop("record").columns
    records = binary_records.select(
        *metadata_columns, dialect.text_of("record").alias("record")
    )
    return with_fields(records, dialect, columns)


def _parse_content_records(
    files: DataFrame,
    dialect: Dialect,
    skip_rows: int,
    parse_headers: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``file_splits.read_numbered_records``, but read a content column and return text."""

    def build_block(offset: Column) -> Column:
        records = F.slice("records", offset + skip_rows + 1, F.lit(BLOCK_RECORDS))
        return F.struct(offset.cast("long").alias("before"), records.alias("block"))

    file_records = with_column_no_pushdown(
        files, "records", dialect.records_of(F.col("content"))
    )
    header = F.get("records", skip_rows - 1).alias("header")
    block_offsets = F.expr(
        f"sequence(0, greatest(size(records) - {skip_rows + 1}, 0), {BLOCK_RECORDS})"
    )
    return (
        parse_headers(file_records.select("path", "modified_at", "records", header))
        .select("*", F.inline_outer(F.transform(block_offsets, build_block)))
        .drop("records")
        .repartition(get_shuffle_partitions(files.sparkSession), "path", "before")
        .select("*", F.posexplode("block").alias("record_no", "record"))
        .withColumn("record_no", F.col("before") + F.col("record_no") + 1)
        .drop("before", "block")
    )


def clear_well_formed_text(records: DataFrame) -> DataFrame:
    """Keep the raw text only for overlong records, which halves the storage size."""
    return records.withColumn("record", F.when(F.col("overlong"), F.col("record")))


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the parsed records that have no more fields than their header."""
    return records.where(~F.col("overlong")).drop("overlong", "record")


def get_rejected_records(records: DataFrame, **reject_conditions: Column) -> DataFrame:
    """Return the invalid records with their path, record_no, rejection reason and raw text.

    The reason is 'overlong', or else the name of the first match in ``reject_conditions``.
    """
    reason = F.when(F.col("overlong"), "overlong")
    for name, condition in reject_conditions.items():
        reason = reason.when(condition, name)
    return records.select("path", "record_no", reason.alias("reason"), "record").dropna(
        subset=["reason"]
    )
