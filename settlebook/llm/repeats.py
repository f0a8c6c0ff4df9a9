"""Suffix-array deduplication: remove every long substring that occurs more than once in a corpus.

A suffix array only finds repeats within one shard, so the corpus is sharded by content: windows are
partitioned by anchor, which is the same for identical windows. Consecutive windows with the same
anchor are shuffled together as one excerpt, and excerpts with a unique anchor are filtered out
before the shuffle. Each task builds its shard's suffix array by external induced sorting, with
disk-backed queues and arrays, so its memory use is independent of shard size.

A hot anchor, shared by very many excerpts, would skew its shard. Its excerpts are flagged as
``crowded``, deduplicated and repartitioned by longer anchors. The longest anchor covers a whole
window, so any remaining skew is mostly from exact duplicates, which are counted before the shuffle.

Repeated passages are found the same way, using words instead of bytes. In that case each task also
holds its shard's vocabulary in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.llm.common.arrays import flatten_binary, merge_spans, lengths_to_offsets
from settlebook.llm.common.documents import document_key, join_on_document_key, utf8
from settlebook.llm.common.tasks import schema_with, slice_batches, with_computed
from settlebook.llm.suffixes.anchors import AnchorRuns, stretches, word_stretches
from settlebook.llm.suffixes.external import Workspace
from settlebook.llm.suffixes.shard import repeated_windows, repeated_word_windows
from settlebook.operators.keyed import look_up
from settlebook.session import get_shuffle_partitions
from settlebook.sources.scratch import ScratchSpace, freeing_shuffles, materialize
from settlebook.tasks import Batches, map_batches

SHARD_BYTES = 64 << 20

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_SPANS_DDL = "array<struct<start: int, end: int>>"


class _WindowUnit(NamedTuple):
    """The anchoring and shard search functions for one window unit (bytes or words)."""

    stretches: Callable[..., AnchorRuns]
    search: Callable[..., Batches]


_BYTE_UNIT = _WindowUnit(stretches, repeated_windows)
_WORD_UNIT = _WindowUnit(word_stretches, repeated_word_windows)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    crowd: int = 1024,
    space: Workspace = Workspace(),
) -> DataFrame:
    """Return one row per document with repeats: its ``key`` and its ``repeats`` as byte spans.

    A byte is repeated if it is in a substring of length ``min_bytes`` that also occurs elsewhere,
    in the same document or another. Substrings never cross documents, and every occurrence is
    reported. Spans may overlap. ``crowd`` is the number of excerpts that may share an anchor before
    it is treated as a hot key; like ``space``, it affects performance but not the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    return _find(docs, _BYTE_UNIT, min_bytes, crowd, space)


def find_passages(
    docs: DataFrame, min_words: int, crowd: int = 1024, space: Workspace = Workspace()
) -> DataFrame:
    """Find repeats of ``min_words`` consecutive words, returned as byte spans in ``passages``.

    This is the word-level version of ``find_repeats``. Whole words are compared exactly, ignoring
    the ASCII whitespace between them, so passages match regardless of byte length or line wrapping.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    return _find(docs, _WORD_UNIT, min_words, crowd, space).withColumnRenamed(
        "repeats", "passages"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, passage_words: int | None = None, **limits
) -> DataFrame:
    """Add ``repeats`` (maximal repeated byte spans) and ``kept`` (the other bytes, concatenated).

    Null text is treated as empty. Every row is a document, even if its id is null or duplicated,
    so two identical rows both have their text removed. Existing repeats or kept columns are
    replaced. A span boundary may split a multi-byte character; use ``without_repeats`` for valid
    text. Empty input gives empty output. Very long texts are sorted in excerpts like any other,
    but a single task loads the full text to remove its repeats.

    If ``passage_words`` is set, also add or replace ``passages``: the maximal spans that
    ``find_passages`` finds for that many words. These are only reported, not removed.
    """

    def strip_repeats(
        texts: pa.Array, repeats: pa.Array, *passages: pa.Array
    ) -> list[pa.Array]:
        spans = _merge_row_spans(repeats)
        deduped = map(b"".join, map(_slices_between_spans, texts.to_pylist(), spans))
        passage_spans = (
            pa.array(_merge_row_spans(col), pa.list_(_SPAN_TYPE)) for col in passages
        )
        return [
            pa.array(spans, pa.list_(_SPAN_TYPE)),
            pa.array(list(deduped), pa.binary()),
            *passage_spans,
        ]

    joined = join_on_document_key(docs, find_repeats(docs, min_bytes, **limits))
    inputs = [utf8(), F.col("repeats")]
    added_ddl = f"repeats {_SPANS_DDL}, kept binary"
    if passage_words is not None:
        joined = join_on_document_key(
            joined, find_passages(docs, passage_words, **limits)
        )
        inputs = [*inputs, F.col("passages")]
        added_ddl = f"{added_ddl}, passages {_SPANS_DDL}"
    return with_computed(joined, inputs, added_ddl, strip_repeats)


def without_repeats(
    docs: DataFrame, min_bytes: int = 400, length_column: str | None = None, **limits
) -> DataFrame:
    """Return the documents with repeats removed from ``text``, preserving the input columns.

    A character is removed if any of its bytes is, and a document is dropped if the removal leaves
    only whitespace. For modified texts, ``length_column`` (if present) is set to the new character
    count. Documents without repeats are unchanged; edge cases are handled as in ``remove_repeats``.
    """

    def strip_repeats(texts: pa.Array, repeats: pa.Array) -> list[pa.Array]:
        slices = map(
            _slices_between_spans, texts.to_pylist(), _merge_row_spans(repeats)
        )
        deduped = [
            "".join(part.decode(errors="ignore") for part in parts) for parts in slices
        ]
        return [pa.array(deduped, pa.string()), repeats.is_valid()]

    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    joined = keyed.join(find_repeats(docs, min_bytes, **limits), "key", "left")
    affected_text = F.when(F.col("repeats").isNotNull(), utf8("row.text")).otherwise(
        F.lit(b"")
    )
    inputs = [affected_text, F.col("repeats")]
    added_ddl = "kept string, is_cut boolean"
    df = with_computed(
        joined, inputs, added_ddl, strip_repeats, dropping=["key", "repeats"]
    )
    updated_row = F.col("row").withField("text", F.col("kept"))
    if length_column in docs.columns:
        length = F.length("kept").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    df = df.where(~F.col("is_cut") | F.col("kept").rlike(r"\S"))
    output_row = F.when(F.col("is_cut"), updated_row).otherwise(F.col("row"))
    return df.select(F.inline(F.array(output_row)))


def _merge_row_spans(repeats: pa.Array) -> list[list[tuple[int, int]]]:
    starts, ends = (field.to_numpy() for field in repeats.flatten().flatten())
    offsets = lengths_to_offsets(
        repeats.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    return [
        list(zip(*merge_spans(starts[low:high], ends[low:high]))) if high > low else []
        for low, high in zip(offsets, offsets[1:])
    ]


def _slices_between_spans(data: bytes, spans: Sequence[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _find(
    docs: DataFrame, unit: _WindowUnit, window: int, crowd: int, space: Workspace
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), utf8().alias("data"))
    texts = texts.where(F.length("data") >= window).withColumn("copied", F.lit(False))
    anchor_lengths = [max(window // 4, 1), window - window // 10, window]
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    with freeing_shuffles(docs.sparkSession), ScratchSpace() as scratch:
        runs = _repeated_runs(
            texts, unit, window, anchor_lengths, crowd, space, scratch
        )
        return materialize(
            runs.groupBy("key").agg(F.collect_set(span).alias("repeats")), "repeats"
        )


def _repeated_runs(
    texts: DataFrame,
    unit: _WindowUnit,
    window: int,
    anchor_lengths: Sequence[int],
    crowd: int,
    space: Workspace,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find runs of repeated windows (key, start, windows) in ``texts`` (key, data, copied).

    For either unit, a repeated run or anchor run spans ``windows + window - 1`` bytes from start.
    """
    if not anchor_lengths:
        # Excerpts of different lengths can contain the same window, so keep their last anchor.
        full_span = {"start": F.lit(0), "windows": F.length("data") - (window - 1)}
        (size,) = texts.agg(F.sum(F.length("data"))).first()
        return _search_shards(
            texts.withColumns(full_span), size or 0, unit, window, space, scratch
        )

    candidates = _find_candidates(
        texts, unit, window, anchor_lengths[0], crowd, scratch
    )
    run_bytes = F.when(~F.col("crowded"), F.col("windows") + (window - 1))
    candidate_runs = candidates.select(F.inline("wanted"))
    size, has_skew = candidate_runs.agg(F.sum(run_bytes), F.bool_or("crowded")).first()
    excerpts = _extract_excerpts(candidates, window, crowded=False)
    runs = _search_shards(excerpts, size or 0, unit, window, space, scratch)
    if not has_skew:
        return runs

    hot_excerpts = _extract_excerpts(candidates, window, crowded=True)
    is_duplicate = (F.count("*") > 1) | F.bool_or("copied")
    deduped = hot_excerpts.groupBy("anchor", "data").agg(is_duplicate.alias("copied"))
    deduped = scratch.materialize(deduped.withColumn("key", _digest()), "crowd")
    excerpt_runs = _repeated_runs(
        deduped, unit, window, anchor_lengths[1:], crowd, space, scratch
    )
    excerpt_runs = scratch.materialize(
        excerpt_runs.toDF("digest", "within", "windows"), "runs"
    )
    occurrences = hot_excerpts.select("key", "start", _digest().alias("digest"))
    hot_runs = look_up(occurrences, excerpt_runs, ["digest"], "inner")
    return runs.unionByName(
        hot_runs.selectExpr("key", "start + within AS start", "windows")
    )


def _digest() -> Column:
    return F.unhex(F.sha2("data", 256))


def _find_candidates(
    texts: DataFrame,
    unit: _WindowUnit,
    window: int,
    anchor_length: int,
    crowd: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return texts that have non-unique anchors, with the matching anchor runs in ``wanted``."""

    def compute_anchor_runs(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            runs = unit.stretches(*flatten_binary(batch["data"]), window, anchor_length)
            is_duplicate = batch["copied"].to_numpy(zero_copy_only=False)[runs.row]
            columns = {
                "key": batch["key"].take(runs.row),
                "start": runs.start.astype(np.int32),
                "windows": runs.windows.astype(np.int32),
                "anchor": runs.anchor,
                "twice": runs.recurs | is_duplicate,
            }
            yield pa.record_batch(columns)

    schema = schema_with(
        texts, ["key"], "start int, windows int, anchor long, twice boolean"
    )
    anchor_runs = scratch.materialize(
        map_batches(texts, compute_anchor_runs, schema), "anchors"
    )
    repeated_anchors = (
        anchor_runs.groupBy("anchor")
        .agg(F.count("*").alias("uses"), F.bool_or("twice").alias("twice"))
        .where("uses > 1 OR twice")
        .select("anchor", (F.col("uses") > crowd).alias("crowded"))
    )
    candidate_runs = (
        look_up(anchor_runs, repeated_anchors, ["anchor"], "inner")
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "windows", "anchor", "crowded")).alias(
                "wanted"
            )
        )
    )
    # Excerpts overlap, so materialize their source texts instead.
    return scratch.advance(anchor_runs, texts.join(candidate_runs, "key"), "suspects")


def _extract_excerpts(candidates: DataFrame, window: int, crowded: bool) -> DataFrame:
    """Return one row per candidate run matching ``crowded``, with its bytes in ``data``."""
    selected_runs = F.filter("wanted", lambda run: run.crowded == crowded)

    def slice_text(data: Column) -> Column:
        def add_excerpt(run: Column) -> Column:
            excerpt = F.substring(data, run.start + 1, run.windows + (window - 1))
            return run.withField("data", excerpt)

        return F.transform(selected_runs, add_excerpt)

    # Bind the text as a lambda argument so it is read once rather than copied for each excerpt.
    excerpts = F.transform(F.array("data"), slice_text)[0]
    return candidates.select("key", "copied", F.inline(excerpts))


def _search_shards(
    excerpts: DataFrame,
    size: int,
    unit: _WindowUnit,
    window: int,
    space: Workspace,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sort each shard's suffixes and materialize the resulting runs of repeated windows.

    ``size`` is the total excerpt size in bytes. Only one copy of each excerpt is sorted. An anchor
    is skipped if all its excerpts have duplicates, since every window is then known to repeat.
    """
    num_shards = max(
        get_shuffle_partitions(excerpts.sparkSession), -(-size // SHARD_BYTES)
    )
    dedup_window = Window.partitionBy("anchor", "data").orderBy("data")
    needs_search = F.bool_or(~F.col("copied")).over(Window.partitionBy("anchor"))
    duplicate_flags = {
        "copied": F.col("copied") | (F.count("*").over(dedup_window) > 1),
        "is_first": F.row_number().over(dedup_window) == 1,
    }
    data_to_sort = F.when(F.col("is_first") & needs_search, F.col("data")).alias("data")
    shards = (
        excerpts.repartition(num_shards, "anchor")
        .withColumns(duplicate_flags)
        .select("key", "start", "windows", "copied", data_to_sort)
    )
    schema = schema_with(shards, ["key"], "start int, windows int")
    search = partial(unit.search, window=window, space=space)
    return scratch.materialize(map_batches(shards, search, schema), "runs")
