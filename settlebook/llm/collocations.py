"""Phrase collocations: sequences of words that occur together far more often than apart.

Scoring a phrase requires the counts of its prefixes, suffixes and one-word extensions. To avoid
lookups, the counts are processed as two sorted streams, which Spark spills to disk as needed
(Heafield et al., "Scalable modified Kneser-Ney language model estimation", 2013). In prefix order,
a phrase sorts after its prefixes and before its right extensions. In suffix order, with the words
reversed, the same holds for its suffixes and left extensions. Each task can therefore merge phrases
of all lengths in a single pass, holding one row per length. A final sort merges the two results.

Each stream is range-partitioned evenly, even if that splits phrases starting with the same frequent
word. The few phrases whose extensions cross a partition boundary are replicated to both sides.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.llm.common.arrays import expand_ranges
from settlebook.llm.phrase_counts import frequent_phrases
from settlebook.operators.keyed import union_tables
from settlebook.session import get_shuffle_partitions
from settlebook.sources.scratch import materialize
from settlebook.tasks import Batches, map_batches

# A phrase whose parts only ever occur together scores half of this value.
SCORE_SCALE = 2_000_000

_SAMPLES_PER_RANGE = 32
_BOUND_CHARACTERS = 64
_RANKING_FAN_IN = 64

_MERGED_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "words": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),
        "extension": pa.int64(),
    }
)


def collocations(
    docs: DataFrame, max_words: int = 4, min_count: int = 30, nested_percent: int = 80
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a language.

    Output columns are lang, phrase, a (the phrase count), l and r (the left and right counts at the
    lowest-scoring split), n (the language's total word count) and score. The score is the Dice
    coefficient in millionths, floor(2000000 a / (l + r)), computed with exact arithmetic. Ties go
    to the first split. A phrase is excluded if a single longer frequent phrase accounts for at
    least ``nested_percent`` percent of its occurrences.

    See ``frequent_phrases`` for tokenization and the handling of edge-case rows and empty input.
    """
    return score_phrases(frequent_phrases(docs, max_words, min_count), nested_percent)


def score_phrases(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Compute ``collocations`` from the output of ``frequent_phrases``."""
    n_words = F.size("words")
    prefix_counts = F.col("starts")
    suffix_counts = F.col("ends")

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(20,0)")

    def score_split(pos: Column) -> Column:
        phrase_count = to_decimal(prefix_counts[n_words])
        left = prefix_counts[pos]
        right = suffix_counts[n_words - pos]
        score = F.call_function(
            "div", phrase_count * SCORE_SCALE, to_decimal(left) + to_decimal(right)
        )
        return F.struct(
            score.alias("score"), pos.alias("k"), left.alias("l"), right.alias("r")
        )

    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), n_words - 1), score_split)
    )
    return (
        with_neighbour_counts(counts)
        .where(
            to_decimal(F.col("extension")) * 100
            < to_decimal(prefix_counts[n_words]) * nested_percent
        )
        .withColumn("weakest", weakest_split)
        .select(
            "lang",
            F.array_join("words", " ").alias("phrase"),
            prefix_counts[n_words].alias("a"),
            "weakest.l",
            "weakest.r",
            prefix_counts[0].alias("n"),
            "weakest.score",
        )
    )


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` collocations per language, ranked by score, count and phrase bytes.

    Ranking runs in stages over hash buckets so that no task receives all phrases of a language.
    """
    bucket_counts = [1]
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    while bucket_counts[-1] < get_shuffle_partitions(scored.sparkSession):
        bucket_counts.append(bucket_counts[-1] * _RANKING_FAN_IN)
    for n_buckets in reversed(bucket_counts):
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        rank = F.row_number().over(bucket_window.orderBy(*sort_order))
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= limit)
    return scored.withColumn("rank", F.col("rank").cast("long"))


def with_neighbour_counts(counts: DataFrame) -> DataFrame:
    """Return each phrase of two or more words with ``starts``, ``ends`` and ``extension``.

    ``starts`` and ``ends`` hold the counts of its prefixes and suffixes of 0, 1, ... words.
    ``extension`` is the maximum count among its one-word extensions on either side, or 0 if none.
    """
    reversed_words = F.reverse("words")
    by_prefix = _merged_stream(counts).withColumnRenamed("counts", "starts")
    by_suffix = _merged_stream(counts.withColumn("words", reversed_words))
    by_suffix = by_suffix.withColumn("words", reversed_words).withColumnRenamed(
        "counts", "ends"
    )
    return (
        materialize(union_tables(by_prefix, by_suffix), "streams")
        .repartitionByRange("lang", "words")
        .groupBy("lang", "words")
        .agg(*(F.max(name).alias(name) for name in ("starts", "ends", "extension")))
    )


def _merged_stream(counts: DataFrame) -> DataFrame:
    n_partitions = get_shuffle_partitions(counts.sparkSession)
    assign_ranges = partial(_assign_ranges, bounds=_range_bounds(counts, n_partitions))
    phrases = counts.select("lang", "words", "count")
    stream = (
        map_batches(
            phrases,
            assign_ranges,
            "lang string, words array<string>, count long, range int",
        )
        .repartitionById(n_partitions, "range")
        .sortWithinPartitions("lang", "words")
    )
    return map_batches(
        stream.drop("range"), _merge_sorted_phrases, from_arrow_schema(_MERGED_SCHEMA)
    )


def _range_bounds(counts: DataFrame, n_partitions: int) -> list[tuple[str, ...]]:
    """Estimate balanced range partition boundaries from a few sampled rows per partition."""
    sample_modulus = max(counts.count() // (n_partitions * _SAMPLES_PER_RANGE), 1)
    sampled = counts.where(
        F.pmod(F.xxhash64("lang", "words"), F.lit(sample_modulus)) == 0
    )
    key = F.transform(F.array_prepend("words", F.col("lang")), _truncate_word)
    keys = sorted(tuple(row[0]) for row in sampled.select(key).collect())
    return [keys[len(keys) * i // n_partitions] for i in range(1, n_partitions) if keys]


def _truncate_word(word: Column) -> Column:
    return F.left(word, F.lit(_BOUND_CHARACTERS))


def _assign_ranges(batches: Batches, bounds: Sequence[tuple[str, ...]]) -> Batches:
    """Assign each phrase to its range and replicate it to any that may contain its extensions."""

    def get_range_span(lang: str, words: list[str]) -> tuple[int, int]:
        key = (lang, *words)
        return bisect_right(bounds, key), bisect_right(
            bounds, key, key=lambda b: b[: len(key)]
        )

    for batch in batches:
        spans = map(
            get_range_span, batch["lang"].to_pylist(), batch["words"].to_pylist()
        )
        first, last = np.fromiter(spans, (np.int64, 2)).T
        row_indices, range_ids = expand_ranges(first, last - first + 1)
        yield batch.take(row_indices).append_column(
            "range", pa.array(range_ids, pa.int32())
        )


@dataclass
class _Cursor:
    """The current phrase of a given length and the maximum extension count seen so far."""

    lang: str
    words: list[str]
    count: int
    extension: int = 0


def _merge_sorted_phrases(batches: Batches) -> Batches:
    """Add prefix counts and the maximum extension count to each phrase in a sorted stream.

    Every prefix of a frequent phrase is also frequent, so the cursor stack always holds them all.
    """
    cursors: list[_Cursor] = []

    def pop_cursors(depth: int) -> Iterator[dict]:
        while len(cursors) > depth:
            if len(cursors) > 2:
                yield vars(cursors[-1]) | {
                    "counts": [cursor.count for cursor in cursors]
                }
            cursors.pop()

    for batch in batches:
        output_rows = []
        for phrase in map(_Cursor, *(column.to_pylist() for column in batch.columns)):
            output_rows.extend(pop_cursors(len(phrase.words)))
            if cursors:
                cursors[-1].extension = max(cursors[-1].extension, phrase.count)
            cursors.append(phrase)
        yield pa.RecordBatch.from_pylist(output_rows, _MERGED_SCHEMA)
    yield pa.RecordBatch.from_pylist(list(pop_cursors(0)), _MERGED_SCHEMA)
