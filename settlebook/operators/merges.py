"""Merge delivered files into stored tables, giving precedence to the latest file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.keyed import first_per_key, look_up
from settlebook.operators.ordered import with_running_total
from settlebook.sources.scratch import materialize

CATALOGUE_VALUE_COLUMNS = ("asin", "product", "brand", "product_type")

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_PARTITION_ROW_BITS = 33

_FILE_VERSION_TYPE = "struct<modified_at: timestamp, path: string>"


def _file_version() -> Column:
    """Return a sort key that orders files by modification time, then path."""
    return F.struct("modified_at", "path")


def with_row_seq(
    records: DataFrame, row_num_col: str, after: DataFrame | None = None
) -> DataFrame:
    """Assign row_seq to delivered records, ordered by path and then ``row_num_col``.

    The sequence continues from the highest row_seq in ``after``. Only the file list is sorted,
    which avoids a global sort of the records.
    """
    files = (
        records.groupBy("path").agg(F.max(row_num_col).alias("records")).orderBy("path")
    )
    ranked = materialize(
        files.withColumn("rank", F.monotonically_increasing_id()), "files"
    )
    offset = F.col("through") - F.col("records")
    if after is not None:
        offset += after.agg(F.coalesce(F.max("row_seq"), F.lit(0))).scalar()
    cumulative = with_running_total(
        ranked, [], "rank", "records", "through", [_PARTITION_ROW_BITS]
    )
    offsets = cumulative.select("path", offset.alias("row_seq"))
    with_offsets = look_up(records, materialize(offsets, "offsets"), ["path"])
    return with_offsets.withColumn("row_seq", F.col("row_seq") + F.col(row_num_col))


def get_latest_file_per_key(delivered: DataFrame, key: str) -> DataFrame:
    """Return the latest file version and the file count for each delivered value of ``key``."""
    return (
        delivered.select(key, "path", "modified_at")
        .distinct()
        .groupBy(key)
        .agg(
            F.max(_file_version()).alias("version"), F.count("*").alias("export_count")
        )
    )


def plan_replacements(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Determine the merge action for each group of lines, such as a settlement or a document.

    Returns the key, version, export_count, action ('inserted' or 'replaced') and applies. A
    delivery does not apply if the stored lines came from the same file or a newer one, which makes
    merges idempotent and independent of arrival order.
    """
    latest_files = get_latest_file_per_key(delivered, key)
    stored_versions = (
        look_up(stored, latest_files.select(key), [key], "left_semi")
        .select(key, "path", "modified_at")
        .distinct()
        .groupBy(key)
        .agg(F.max(_file_version()).alias("stored_version"))
    )
    is_new = F.col("stored_version").isNull()
    return latest_files.join(stored_versions, key, "left").select(
        *latest_files.columns,
        F.when(is_new, "inserted").otherwise("replaced").alias("action"),
        (is_new | (F.col("version") > F.col("stored_version"))).alias("applies"),
    )


def get_incoming_lines(
    delivered: DataFrame, replacements: DataFrame, key: str
) -> DataFrame:
    """Return the delivered lines that ``plan_replacements`` selected for merging."""
    selected_files = replacements.where("applies").select(key, "version.path")
    return look_up(delivered, selected_files, [key, "path"], "left_semi")


def get_superseded_lines(
    stored: DataFrame, replacements: DataFrame, key: str
) -> DataFrame:
    """Return the stored lines that ``plan_replacements`` marked for replacement."""
    return look_up(
        stored, replacements.where("applies").select(key), [key], "left_semi"
    )


def get_retained_lines(
    stored: DataFrame, replacements: DataFrame, key: str
) -> DataFrame:
    """Return the stored lines that are not replaced, including those with a null key."""
    return look_up(
        stored, replacements.where("applies").select(key), [key], "left_anti"
    )


def with_merge_outcome(
    summary: DataFrame, replacements: DataFrame, key: str
) -> DataFrame:
    """Add action, source_path and export_count to a summary of the merged lines by ``key``."""
    outcomes = replacements.select(
        key, "action", F.col("version.path").alias("source_path"), "export_count"
    )
    return summary.join(outcomes, key, "left").fillna(
        {"action": "kept", "export_count": 0}
    )


def upsert_lookup(
    stored: DataFrame, delivered: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Upsert delivered records into a lookup table, leaving one row per key.

    Stored rows are deduplicated to the first per key. The first delivered record in the latest file
    replaces that row unless the row came from a newer file, so deliveries may arrive in any order.

    The result has the stored columns plus version (the row's source file), previous (a struct of
    the prior values) and action ('inserted', 'updated' if any of ``compare_cols`` changed, or
    'unchanged'). Keys are now unique, so row_seq no longer breaks ties and is 0 for inserted rows.
    """
    value_cols = [
        name for name in stored.columns if name != key and name in delivered.columns
    ]
    if "version" not in stored.columns:
        stored = stored.withColumn("version", F.lit(None).cast(_FILE_VERSION_TYPE))
    existing = stored.select(
        key, "row_seq", "version", F.struct(*value_cols).alias("previous")
    )
    precedence = F.struct(_file_version(), -F.col("record_no"))
    latest = delivered.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), precedence).alias("latest"),
        F.max(_file_version()).alias("latest_version"),
    )
    version = F.greatest("version", "latest_version")
    current = F.coalesce(
        F.when(F.col("latest_version") == version, F.col("latest")), "previous"
    )

    def get_compared_values(struct_col: str) -> Column:
        return F.struct(*(f"{struct_col}.{name}" for name in compare_cols))

    action = (
        F.when(F.col("previous").isNull(), "inserted")
        .when(
            get_compared_values("current") != get_compared_values("previous"), "updated"
        )
        .otherwise("unchanged")
    )
    return (
        first_per_key(existing.dropna(subset=[key]), [key])
        .join(latest, key, "full")
        .withColumns({"current": current, "version": version})
        .select(
            "row_seq", key, "current.*", "version", "previous", action.alias("action")
        )
        .fillna({"row_seq": 0})
    )


def refresh_catalogue(products: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert product exports into the catalogue. A name-only change is not flagged as an update."""
    return upsert_lookup(products, delivered, "sku", CATALOGUE_VALUE_COLUMNS)


def refresh_customer_ids(customer_ids: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert customer exports into the lookup from customer code to internal id."""
    return upsert_lookup(customer_ids, delivered, "customer_code", ["customer_id"])
