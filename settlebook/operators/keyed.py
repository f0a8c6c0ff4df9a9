"""DataFrame helpers that keep query plans efficient, even with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_seq"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` value.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_cols = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(F.expr(f"min_by(`{c}`, {order_by}) AS `{c}`") for c in value_cols)
    )


def look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, unless the join shares its partitioning with the operator that built
    the lookup or with the downstream operator. Wrapping the join keys in ``greatest`` preserves
    their values while preventing that partitioning reuse.
    """
    wrapped_keys = {key: F.expr(f"greatest(`{key}`, `{key}`)") for key in keys}
    return df.join(lookup.withColumns(wrapped_keys), list(keys), how).withColumns(
        wrapped_keys
    )


def look_up_without_broadcast(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``look_up`` as a sort-merge join, for a lookup table that grows with the data.

    Spark estimates a stored table's size from its compressed files, but a broadcast builds a hash
    table about ten times that size in one process. A sort-merge join shuffles and sorts both sides
    and can spill to disk. Skewed partitions are still split.
    """
    return look_up(df, lookup.hint("merge"), keys, how)


def join_exploded(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner ``look_up`` on tables exploded to many times their original row count.

    Spark estimates such a table at its pre-explode size and would collect all of it for a
    broadcast. This uses a sort-merge join instead, which can spill to disk.
    """
    return look_up_without_broadcast(df, lookup, keys, "inner")


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    Builds a Bloom filter in which each key sets three bits of one 64-bit word, so at most
    ``num_words`` rows are broadcast regardless of the key count. The false positive rate is about
    1% at five keys per word and 25% at twenty.
    """
    word_index = F.pmod(F.shiftrightunsigned(F.xxhash64(key), 18), F.lit(num_words))
    bit_template = f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {{}}) & 63))"
    mask = F.expr(" | ".join(bit_template.format(shift) for shift in (0, 6, 12)))
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom), might_contain, "left_semi")


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row of ``df``, blocking predicate pushdown on it.

    Spark pushes a filter on an ordinary column down to the scan, re-evaluating its expression on
    every pre-aggregation row. It does not push a filter through a generator.
    """
    return df.withColumn(output_col, F.explode_outer(F.array(expr)))


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
