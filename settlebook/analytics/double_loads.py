"""Detect statement files that were fully or partially loaded twice.

Files are first deduplicated by content. Lines that occur in the same remaining files with the same
counts are then collapsed into one set. Files are paired only after that, and the pairs are finally
expanded to the duplicate files. All grouping uses digests, so no list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import statement_amount, total
from settlebook.operators.keyed import look_up
from settlebook.operators.statement import drop_repeated_headers
from settlebook.sources.scratch import materialize
from settlebook.terms import BATCH, STATEMENT_FIELDS

# Target number of group members per salt bucket in the salted join.
_MEMBERS_PER_TASK = 256

_FILE_KEYS = [*BATCH, "file_name"]


def duplicate_files(statement: DataFrame) -> DataFrame:
    """Return the pairs of files in a raw statement that share lines, with overlap metrics."""
    line_counts, files = _profile_files(statement)
    versions = materialize(
        files.groupBy("content", "size", "amount").agg(
            F.min("loaded").alias("original"), F.count("*").alias("members")
        )
    )
    file_versions = look_up(
        files, versions.select("content", "original", "members"), ["content"]
    )
    originals = file_versions.where("loaded = original").select(
        *_FILE_KEYS, _version_struct().alias("version")
    )

    identical = versions.where("members > 1").select(
        _version_struct().alias("one"),
        _version_struct().alias("other"),
        F.col("size").alias("shared_lines"),
        F.col("amount").alias("shared_amount"),
    )
    pairs = identical.unionByName(
        _version_overlaps(look_up(line_counts, originals, _FILE_KEYS, "inner"))
    )
    for side in ("one", "other"):
        file_struct = F.struct(*_FILE_KEYS, "loaded").alias(f"{side}_file")
        keyed_pairs = pairs.withColumns(
            {name: F.col(side)[name] for name in ("original", "members")}
        )
        pairs = _salted_group_join(
            keyed_pairs,
            file_versions.select("original", "members", file_struct),
            "original",
        )

    left_file = F.col("one_file")
    right_file = F.col("other_file")
    shared_lines = F.col("shared_lines")
    left_is_earlier = left_file["loaded"] < right_file["loaded"]
    relation = (
        F.when(shared_lines == F.greatest("one.size", "other.size"), "identical")
        .when(shared_lines == F.least("one.size", "other.size"), "contained")
        .otherwise("overlapping")
    )
    return pairs.where(left_is_earlier | (F.col("one") != F.col("other"))).select(
        *(left_file[name].alias(name) for name in BATCH),
        F.when(left_is_earlier, left_file)
        .otherwise(right_file)["file_name"]
        .alias("earlier_file"),
        F.when(left_is_earlier, right_file)
        .otherwise(left_file)["file_name"]
        .alias("later_file"),
        "shared_lines",
        "shared_amount",
        relation.alias("relation"),
    )


def _version_struct() -> Column:
    """Build a struct of a content version's first load position, file count and line count."""
    return F.struct("original", "members", "size")


def _set_digest(*columns: str) -> Column:
    """Aggregate a set of distinct rows into an order-independent 128-bit digest."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2)))


def _profile_files(statement: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each line's occurrence count per file, and each file's size, amount and digest.

    Only settlements that span multiple files are compared. A file that also contains other
    settlements cannot be identical to any other file, so it gets a unique content digest.
    """
    lines = drop_repeated_headers(statement).where(F.col("settlement_id").isNotNull())
    settlement_keys = [*BATCH, "settlement_id"]
    file_settlements = materialize(
        lines.groupBy(*_FILE_KEYS, "settlement_id").agg(
            F.count("*").alias("size"), F.min("row_seq").alias("loaded")
        )
    )
    shared_settlements = (
        file_settlements.groupBy(*settlement_keys).count().where(F.col("count") > 1)
    )
    line_hash = F.unhex(F.sha2(F.to_json(F.struct(*BATCH, *STATEMENT_FIELDS)), 256))
    line_counts = materialize(
        look_up(lines, shared_settlements, settlement_keys, "left_semi")
        .groupBy(
            *_FILE_KEYS,
            line_hash.alias("line"),
            statement_amount(F.col("amount")).alias("amount"),
        )
        .agg(F.count("*").alias("copies"))
    )
    file_sizes = file_settlements.groupBy(*_FILE_KEYS).agg(
        F.sum("size").alias("size"), F.min("loaded").alias("loaded")
    )
    is_fully_compared = F.col("compared") == F.col("size")
    files = (
        line_counts.groupBy(*_FILE_KEYS)
        .agg(
            _set_digest("line", "copies").alias("content"),
            F.sum("copies").alias("compared"),
            total("copies * amount", "amount"),
        )
        .join(file_sizes, _FILE_KEYS)
        .withColumn(
            "content",
            F.when(is_fully_compared, F.col("content")).otherwise(F.array("loaded")),
        )
    )
    return line_counts, materialize(files)


def _version_overlaps(line_counts: DataFrame) -> DataFrame:
    """Compute shared lines and amount for each pair of distinct versions (``one``, ``other``)."""
    line_sets = (
        line_counts.groupBy("line", "amount")
        .agg(
            _set_digest("version", "copies").alias("holders"),
            F.count("*").alias("members"),
        )
        .where(F.col("members") > 1)
        .groupBy("holders", "members")
        .agg(
            F.min("line").alias("line"),
            F.count("*").alias("line_count"),
            total("amount"),
        )
    )
    line_versions = materialize(
        look_up(line_counts.drop("amount"), line_sets, ["line"], "inner")
    )
    other_versions = line_versions.selectExpr(
        "line", "members", "version AS other", "copies AS other_copies"
    )
    return (
        _salted_group_join(
            line_versions.withColumnRenamed("version", "one"), other_versions, "line"
        )
        .where(F.col("one") < F.col("other"))
        .withColumn("in_both", F.least("copies", "other_copies"))
        .groupBy("one", "other")
        .agg(
            F.sum(F.col("in_both") * F.col("line_count")).alias("shared_lines"),
            total("in_both * amount", "shared_amount"),
        )
    )


def _salted_group_join(df: DataFrame, group_members: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, salting large groups. Both sides must hold the group size in ``members``."""
    num_salts = F.ceil(F.col("members") / _MEMBERS_PER_TASK)
    salted = group_members.withColumn(
        "task", F.pmod(F.xxhash64(*group_members.columns), num_salts)
    ).drop("members")
    replicated = df.withColumn("task", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return replicated.join(salted, [key, "task"]).drop("task")
