"""Apply vectorised functions to DataFrame columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from settlebook.tasks import Batches, map_batches

SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch


def schema_with(
    df: DataFrame, passthrough: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema from the ``passthrough`` columns of ``df``, then those in ``added_ddl``."""
    fields = [StructField(name, df.schema[name].dataType) for name in passthrough]
    return StructType(fields + StructType.fromDDL(added_ddl).fields)


def with_computed(
    df: DataFrame,
    inputs: Sequence[Column],
    added_ddl: str,
    compute: Callable[..., Sequence[pa.Array]],
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``added_ddl`` by applying ``compute`` to ``inputs`` as Arrow arrays.

    Existing columns with the same names are overwritten. All other columns pass through unless
    listed in ``dropping``.
    """
    new_names = StructType.fromDDL(added_ddl).names
    renamed_df, passthrough = _with_positional_names(
        df, inputs, [*new_names, *dropping]
    )

    def compute_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            computed = compute(*batch.columns[len(passthrough) :])
            yield pa.record_batch(
                [*batch.columns[: len(passthrough)], *computed],
                [*passthrough, *new_names],
            )

    result = map_batches(
        renamed_df,
        compute_batches,
        schema_with(renamed_df, list(passthrough), added_ddl),
    )
    return result.toDF(*passthrough.values(), *new_names)


def where_computed(
    df: DataFrame, inputs: Sequence[Column], predicate: Callable[..., Sequence[bool]]
) -> DataFrame:
    """Filter rows by applying ``predicate`` to ``inputs`` as Arrow arrays."""
    renamed_df, passthrough = _with_positional_names(df, inputs, [])

    def filter_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.select(list(passthrough)).filter(
                predicate(*batch.columns[len(passthrough) :])
            )

    return map_batches(
        renamed_df, filter_batches, renamed_df.select(*passthrough).schema
    ).toDF(*passthrough.values())


def _with_positional_names(
    df: DataFrame, inputs: Sequence[Column], excluded: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Select the passthrough columns and then ``inputs``, named by position to avoid collisions.

    Also return a mapping from each passthrough column's positional name to its original name.
    """
    names = [f"_{i}" for i in range(len(df.columns) + len(inputs))]
    passthrough = {
        new: old for new, old in zip(names, df.columns) if old.lower() not in excluded
    }
    return (
        df.select("*", *inputs)
        .toDF(*names)
        .select(*passthrough, *names[len(df.columns) :]),
        passthrough,
    )
