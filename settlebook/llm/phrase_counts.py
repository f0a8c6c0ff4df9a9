"""Exact counts of all frequent phrases (n-grams) in a corpus, by language.

Nearly all phrases are rare, and shuffling their text would move many times the size of the corpus.
Counting therefore takes two passes (Park, Chen and Yu, "An effective hash-based algorithm for
mining association rules", 1995). The first hashes each phrase to a cell of a count sketch, which is
partitioned across tasks and costs four bytes per phrase to build. Cells can only overcount. The
second finds the phrases in frequent cells with a Bloom filter and counts them exactly by text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.llm.common.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
)
from settlebook.llm.common.tasks import slice_batches
from settlebook.session import get_shuffle_partitions
from settlebook.sources.scratch import materialize
from settlebook.tasks import Batches, map_batches

UNKNOWN_LANGUAGE = "und"

# Word delimiters separate words. A phrase never spans a phrase delimiter.
WORD_DELIMITERS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    WORD_DELIMITERS + PHRASE_DELIMITERS,
    b" " * len(WORD_DELIMITERS) + b"\n" * len(PHRASE_DELIMITERS),
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELL_BITS = 24
_MAX_CELL_COUNT = 255
_CELLS_PER_SLOT = 3
_AGGREGATION_BUFFER_BYTES = 24 << 20


def frequent_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns the columns lang, words and count. ASCII letters are lowercased. Words are split on
    ``WORD_DELIMITERS``, phrases never span ``PHRASE_DELIMITERS``, and occurrences may overlap. The
    empty phrase holds the total word count of its language.

    A null lang is treated as 'und' and a null text as empty. Duplicate rows are each counted, and
    other columns are ignored. Empty input gives no rows. A task needs about 30 bytes of memory per
    byte of its longest text. The sketch has 2**24 cells per shuffle partition, and the Bloom filter
    uses at most ``filter_bytes``. If either is too small, more rare phrases are shuffled as text,
    but the counts stay exact.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("max_words and min_count must be positive")
    lang_prefix = F.concat(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)), F.lit("\n"))
    texts = docs.select(
        F.make_valid_utf8(lang_prefix).cast("binary").alias("heading"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    sketch = _Sketch(
        max_words, (get_shuffle_partitions(docs.sparkSession) - 1).bit_length()
    )
    bloom_filter = _broadcast_bloom_filter(
        sketch.crowded_cells(texts, min_count), filter_bytes
    )
    count_candidates = partial(_count_phrases, sketch=sketch, crowded=bloom_filter)
    frequent = (
        map_batches(texts, count_candidates, "key string, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
    )
    phrase = F.substring_index("key", "\n", -1)
    lang = F.left("key", F.length("key") - F.length(phrase) - 1).alias("lang")
    words = F.array_remove(F.split(phrase, " "), "").alias("words")
    return materialize(frequent.select(lang, words, "count"), "phrases")


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 32)) * _HASH_MULTIPLIER


class _TokenizedTexts:
    """The flattened words of a batch of texts, each lowercased and followed by one space."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_binary(texts)
        data = np.insert(data, offsets, ord("\n"))
        data = np.frombuffer(bytearray(data).translate(_NORMALIZATION_TABLE), np.uint8)
        is_phrase_delimiter = data == ord("\n")
        in_word = ~is_phrase_delimiter & (data != ord(" "))
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        data[ends], in_word[ends] = ord(" "), True
        self._data = data[in_word]
        self._bounds = lengths_to_offsets(ends - starts + 1)
        self.spelled = binary_array(self._data, self._bounds)
        self.counts = np.diff(
            np.searchsorted(starts, offsets + np.arange(len(offsets)))
        )
        # Whether each word can continue a phrase, plus a False sentinel after the last word.
        self.continues = np.ones(len(starts) + 1, bool)
        self.continues[np.searchsorted(starts, np.flatnonzero(is_phrase_delimiter))] = (
            False
        )

    def hashes(self) -> np.ndarray:
        """Hash each word by its length, first eight bytes and last eight bytes."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        windows = np.ndarray(len(self._data), "<u8", padded, strides=(1,))
        lengths = np.diff(self._bounds)
        width = np.minimum(lengths, 8)
        shift = (64 - 8 * width).view(np.uint64)
        head = windows[self._bounds[:-1]] << shift
        tail = windows[self._bounds[1:] - width] << shift
        return _mix_hash(_mix_hash(head + lengths.view(np.uint64)) + tail)


@dataclass(frozen=True)
class _Sketch:
    """A sketch of phrase counts, partitioned into 2**bucket_bits buckets with one task each."""

    max_words: int
    bucket_bits: int

    def cells(self, words: _TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the cell of every n-gram and a mask of valid phrases."""
        hashes = word_hashes = words.hashes()
        is_phrase = np.ones(len(word_hashes), bool)
        for length in range(1, self.max_words + 1):
            yield hashes >> (64 - _CELL_BITS - self.bucket_bits), is_phrase
            hashes = _mix_hash(hashes[:-1]) + word_hashes[length:]
            is_phrase = is_phrase[:-1] & words.continues[length:-1]

    def crowded_cells(self, texts: DataFrame, min_count: int) -> DataFrame:
        cell_counts = map_batches(
            texts.select("text"), self._tally, "bucket int, entries binary"
        )
        find_frequent = partial(
            _find_frequent_cells, enough=min(min_count, _MAX_CELL_COUNT)
        )
        buckets = cell_counts.repartitionById(1 << self.bucket_bits, "bucket")
        return materialize(map_batches(buckets, find_frequent, "cell long"), "cells")

    def _tally(self, batches: Batches) -> Batches:
        """Yield partial counts per bucket, as 32-bit entries that pack a cell index and a count."""
        ngram_cells = (
            pair
            for batch in slice_batches(batches)
            for pair in self.cells(_TokenizedTexts(batch["text"]))
        )
        buckets = np.arange((1 << self.bucket_bits) + 1)
        for buffer in _buffer_arrays(
            cells[is_phrase] for cells, is_phrase in ngram_cells
        ):
            cells, counts = np.unique(
                np.concatenate(buffer).view(np.int64), return_counts=True
            )
            entries = (cells << 8 | np.minimum(counts, _MAX_CELL_COUNT)).astype(
                np.uint32
            )
            offsets = 4 * np.searchsorted(cells, buckets << _CELL_BITS)
            columns = [
                buckets[:-1].astype(np.int32),
                binary_array(entries.view(np.uint8), offsets),
            ]
            yield pa.record_batch(columns, ["bucket", "entries"])


def _find_frequent_cells(batches: Batches, enough: int) -> Batches:
    """Yield each cell of one bucket when its count first reaches the threshold ``enough``."""
    counters = np.zeros(1 << _CELL_BITS, np.uint8)
    for batch in batches:
        data, offsets = flatten_binary(batch["entries"])
        frequent_cells = []
        for entries in np.split(data.view(np.uint32), offsets[1:-1] // 4):
            cells = (entries >> 8).astype(np.int64)
            before = counters[cells]
            counters[cells] = after = np.minimum(
                before + (entries & _MAX_CELL_COUNT), enough
            )
            frequent_cells.append(cells[(after == enough) & (before < enough)])
        bucket_offset = batch["bucket"][0].as_py() << _CELL_BITS
        yield pa.record_batch({"cell": bucket_offset + np.concatenate(frequent_cells)})


def _bloom_slots_and_masks(
    cells: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's 64-bit Bloom filter slot and the mask of its three bits in that slot."""
    hashes = _mix_hash(cells.view(np.uint64) * _HASH_MULTIPLIER)
    bit1, bit2, bit3 = (
        np.uint64(1) << ((hashes >> shift) & 63) for shift in (14, 20, 26)
    )
    return (((hashes >> 32) * n_slots) >> 32).view(np.int64), (bit1 | bit2 | bit3).view(
        np.int64
    )


def _broadcast_bloom_filter(cells: DataFrame, max_bytes: int) -> Broadcast[np.ndarray]:
    n_slots = max(min(cells.count() // _CELLS_PER_SLOT, max_bytes // 8), 1)

    def hash_cells(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                [*_bloom_slots_and_masks(batch["cell"].to_numpy(), n_slots)],
                ["slot", "bits"],
            )

    slot_masks = map_batches(cells, hash_cells, "slot long, bits long")
    slots, masks = slot_masks.groupBy("slot").agg(F.bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(n_slots, np.int64)
    bloom_filter[slots.to_numpy()] = masks.to_numpy()
    return cells.sparkSession.sparkContext.broadcast(bloom_filter)


def _count_phrases(
    batches: Batches, sketch: _Sketch, crowded: Broadcast[np.ndarray]
) -> Batches:
    """Count candidate phrases by ``key``, a language prefix followed by the phrase's words.

    ``crowded`` is the Bloom filter of frequent cells. With Apriori pruning, a phrase is a candidate
    only if the subphrases without its first word and without its last word are both candidates.
    """
    partial_counts = []

    def iter_candidates(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        words = _TokenizedTexts(batch["text"])
        partial_counts.append((batch["heading"], words.counts))
        row_idx = np.repeat(np.arange(batch.num_rows), words.counts)
        is_candidate = np.ones(len(row_idx) + 1, bool)
        for length, (cells, is_phrase) in enumerate(sketch.cells(words), 1):
            is_candidate = is_phrase & is_candidate[:-1] & is_candidate[1:]
            slots, masks = _bloom_slots_and_masks(
                cells[is_candidate], len(crowded.value)
            )
            is_candidate[np.flatnonzero(is_candidate)] = (
                crowded.value.take(slots) & masks
            ) == masks
            starts = np.flatnonzero(is_candidate)
            parts = (words.spelled.take(starts + offset) for offset in range(length))
            yield pc.binary_join_element_wise(
                batch["heading"].take(row_idx[starts]), *parts, b""
            )

    for buffer in _buffer_arrays(
        keys for batch in slice_batches(batches) for keys in iter_candidates(batch)
    ):
        partial_counts.append(pc.value_counts(pa.chunked_array(buffer)).flatten())
        for keys, counts in partial_counts:
            yield pa.record_batch({"key": keys.cast(pa.string()), "count": counts})
        partial_counts.clear()


def _buffer_arrays(arrays: Iterable) -> Iterator[list]:
    """Buffer arrays for aggregation, flushing at ``_AGGREGATION_BUFFER_BYTES`` or end of input."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        if (
            buffered_bytes := buffered_bytes + array.nbytes
        ) >= _AGGREGATION_BUFFER_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
