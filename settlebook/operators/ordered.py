"""Compute running totals and lags within groups that are too large for one task.

A plain window shuffles an entire group to one task. These helpers split each group into blocks by
the high bits of an integer position, and combine only the per-block aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of position bits covered by each block level. With 23 bits left for the top level, no
# window partition exceeds 2**23 rows, regardless of how the positions are distributed.
LEVEL_BITS = (18, 23)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    level_bits: Sequence[int] = LEVEL_BITS,
) -> DataFrame:
    """Add ``output_col``: the inclusive running total of ``value_col`` within each group.

    Rows are ordered by ``position_col``, which must be unique within a group. Keys must not be
    null. ``df`` is read several times, so it should be materialized or a plain scan.
    """
    if not level_bits:
        group_window = Window.partitionBy(*keys).orderBy(position_col)
        return df.withColumn(output_col, F.sum(value_col).over(group_window))

    block_col = f"_block{len(level_bits)}"
    block_keys = [*keys, block_col]
    blocks = df.withColumn(
        block_col, F.shiftright(F.col(position_col).cast("long"), level_bits[0])
    )
    sums = blocks.groupBy(*block_keys).agg(F.sum(value_col).alias("_sum"))
    offsets = with_running_total(
        sums, keys, block_col, "_sum", "_through", level_bits[1:]
    ).select(*block_keys, (F.col("_through") - F.col("_sum")).alias("_offset"))
    block_cumsum = F.sum(value_col).over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    # Spark overestimates the size of the offsets, which come from a join, and would broadcast the
    # input rows instead. The window has already partitioned and sorted those rows by block, so a
    # sort-merge join does not shuffle them again.
    return (
        blocks.withColumn(output_col, block_cumsum)
        .join(offsets.hint("merge"), block_keys)
        .withColumn(output_col, F.col(output_col) + F.col("_offset"))
        .drop(block_col, "_offset")
    )


def with_previous_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    level_bits: Sequence[int] = LEVEL_BITS,
) -> DataFrame:
    """Add ``output_col``: the previous position in the row's group, or null for the first row.

    The input requirements are the same as for ``with_running_total``.
    """

    def with_lag(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(position_col)
        return input_df.withColumn(output_col, F.lag(position_col).over(window))

    if not level_bits:
        return with_lag(df, keys)

    bits, *upper_bits = level_bits
    block_col = f"_block{len(level_bits)}"
    block_keys = [*keys, block_col]
    blocks = df.withColumn(
        block_col, F.shiftright(F.col(position_col).cast("long"), bits)
    )
    block_ends = blocks.groupBy(*block_keys).agg(
        F.max(position_col).alias(position_col)
    )
    parent_bits = [bits + upper_bits[0], *upper_bits[1:]] if upper_bits else []
    lagged = with_previous_position(
        block_ends, keys, position_col, "_earlier_end", parent_bits
    )
    previous_block_ends = lagged.select(
        *block_keys, F.col("_earlier_end").alias("_carried")
    )
    return (
        with_lag(blocks, block_keys)
        .join(previous_block_ends, block_keys)
        .withColumn(output_col, F.coalesce(output_col, "_carried"))
        .drop(block_col, "_carried")
    )
