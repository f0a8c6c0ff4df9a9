"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each task groups its texts into segments of bounded size and
stores the positions of every term in each segment. Posting list size is therefore independent of
corpus size, even for common terms. A search broadcasts the query terms and intersects their posting
lists within each segment, rarest term first. Neither indexing nor searching shuffles postings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlebook.llm.common.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
    weighted_chunks,
)
from settlebook.llm.common.documents import document_key, utf8
from settlebook.llm.common.files import get_validated_paths, list_files, write_dataset
from settlebook.llm.common.tasks import schema_with, slice_batches
from settlebook.operators.keyed import union_tables
from settlebook.sources.folders import Folder
from settlebook.sources.scratch import materialize, create_temp_folder
from settlebook.sources.task_files import open_file
from settlebook.tasks import Batches, map_batches

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters. This table lowercases
# A-Z and maps all non-word bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SUFFIX = ".parquet"
_SCHEMA_NOTE = "_schema.json"
_NO_TERM = -1
_CANDIDATES_PER_STEP = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: distinct terms, term id per word, and word count per text."""

    terms: pa.Array
    sequence: np.ndarray
    counts: np.ndarray


def split_words(texts: list[bytes]) -> TokenizedTexts:
    """Tokenize UTF-8 texts into normalized, dictionary-encoded words."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = data != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    counts = np.diff(np.searchsorted(starts, text_starts))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index stored as Parquet ``files``, with one row group per segment.

    ``table`` reads those files and has one row per term and one per document in each segment.
    """

    files: DataFrame
    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index all words, writing to ``path`` or to an application-scoped temporary folder.

        Null text has no words. Every row is a document, even if its id is null or duplicated.
        """
        spark = docs.sparkSession
        path = path or create_temp_folder(spark, "index").path
        texts = docs.select(document_key().alias("key"), utf8().alias("data"))
        columns_ddl = (
            "first int, n_words int, term binary, gaps array<int>, segment long"
        )

        def write_partition(file: pa.NativeFile, batches: Batches) -> int:
            return _write_segments(file, _iter_segments(batches, segment_bytes))

        schema = schema_with(texts, ["key"], columns_ddl).jsonValue()
        write_dataset(
            texts, path, _SUFFIX, write_partition, notes={_SCHEMA_NOTE: schema}
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index, raising an error if its build is incomplete."""
        paths = get_validated_paths(spark, path, _SUFFIX)
        schema = StructType.fromJson(Folder(spark, path).read_note(_SCHEMA_NOTE))
        table = spark.read.schema(schema).parquet(*paths)
        return cls(list_files(spark, path, _SUFFIX), table)

    @property
    def documents(self) -> DataFrame:
        """Each document's segment, key, start position within the segment, and word count."""
        return self.table.where("n_words IS NOT NULL").select(
            "segment", "key", "first", "n_words"
        )

    @property
    def postings(self) -> DataFrame:
        """The delta-encoded positions of each term in each segment."""
        return self.table.where("term IS NOT NULL").select("segment", "term", "gaps")

    def search(
        self,
        items: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Find document passages that match ``window`` consecutive words of a query item.

        ``items`` has item_id and text columns. Items shorter than the window are matched in full,
        and items with no words are skipped. ``slop`` allows that many extra words within a match.

        Returns one row per passage: key, doc_id, item_id, start and end word offsets, and an
        ``exact`` flag. Overlapping matches with the same item and flag are merged. Items are
        searched in blocks of about ``block_bytes``. Each block's results are materialized and its
        broadcast destroyed before the next is loaded, so memory does not grow with the item count.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop not negative")
        items = items.select("item_id", utf8().alias("data")).distinct()
        total_bytes = items.agg(F.sum(F.length("data") + 16)).first()[0] or 1
        num_blocks = math.ceil(total_bytes / block_bytes)
        block_id = F.pmod(F.xxhash64("item_id", "data"), F.lit(num_blocks))
        matches = (
            self._search(items.where(block_id == n), window, slop)
            for n in range(num_blocks)
        )
        return union_tables(*matches).select(
            "key", "key.doc_id", "item_id", "start", "end", "exact"
        )

    def _search(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        block = items.toArrow()
        words = split_words(block["data"].to_pylist())
        query_broadcast = items.sparkSession.sparkContext.broadcast(
            (block["item_id"], *words)
        )

        def search_files(batches: Batches) -> Batches:
            item_ids, vocabulary, term_ids, counts = query_broadcast.value
            windows = _build_query_windows(term_ids, counts, window)
            for documents, postings in _read_segments(batches, vocabulary):
                bounds = lengths_to_offsets(documents["n_words"].to_numpy())
                index = _PostingLists(
                    postings, len(vocabulary), int(bounds[-1]) + window + slop
                )
                doc, item, exact, start, end = _match_passages(
                    index, bounds, *windows, slop
                )
                id_columns = {
                    "key": documents["key"].take(doc),
                    "item_id": item_ids.take(item),
                }
                span_columns = {"start": start, "end": end, "exact": exact == 1}
                yield from pa.table(id_columns | span_columns).to_batches()

        item_type = items.schema["item_id"].dataType.simpleString()
        added_ddl = f"item_id {item_type}, start long, end long, exact boolean"
        matches = map_batches(
            self.files, search_files, schema_with(self.table, ["key"], added_ddl)
        )
        passages = materialize(matches, "passages")
        query_broadcast.destroy()
        return passages


def _iter_segments(batches: Batches, segment_bytes: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, segment_bytes // 8):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= segment_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_segments(file: pa.NativeFile, segments: Iterator[pa.Table]) -> int:
    """Index the current task's segments, write each as a row group, and return their count."""
    indexed = map(
        _build_inverted_index, segments, count(TaskContext.get().partitionId() << 32)
    )
    first = next(indexed)
    with pq.ParquetWriter(
        file, first.schema, compression="zstd", use_dictionary=False
    ) as writer:
        for num_written, table in enumerate(chain([first], indexed), 1):
            writer.write_table(table, row_group_size=table.num_rows)
    return num_written


def _read_segments(
    files: Batches, vocabulary: pa.Array
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each segment's documents and its postings for ``vocabulary``, keyed by term id."""
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in files):
        with open_file(path) as file:
            parquet_file = pq.ParquetFile(file)
            for row_group in range(parquet_file.num_row_groups):
                table = parquet_file.read_row_group(row_group, use_threads=False)
                documents = table.select(["key", "n_words"]).filter(
                    table["n_words"].is_valid()
                )
                term_ids = pc.index_in(table["term"], vocabulary)
                postings = pa.table({"number": term_ids, "gaps": table["gaps"]})
                yield documents, postings.filter(term_ids.is_valid())


def _build_inverted_index(segment: pa.Table, number: int) -> pa.Table:
    words = split_words(segment["data"].to_pylist())
    by_term = np.sort(
        words.sequence.astype(np.int64) << 32 | np.arange(len(words.sequence))
    )
    positions = by_term.astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(words.sequence))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    documents = {
        "key": segment["key"],
        "first": lengths_to_offsets(words.counts)[:-1].astype(np.int32),
        "n_words": words.counts.astype(np.int32),
    }
    postings = {"term": words.terms, "gaps": list_array(gaps, offsets)}
    table = pa.concat_tables(
        [pa.table(documents), pa.table(postings)], promote_options="default"
    )
    return table.append_column("segment", pa.repeat(number, table.num_rows))


class _PostingLists:
    """A segment's query-term postings, packed into one sorted array of term * stride + position."""

    def __init__(self, postings: pa.Table, vocab_size: int, reach: int):
        postings = postings.sort_by("number")
        term_ids = postings["number"].to_numpy().astype(np.int64)
        gaps, offsets = flatten_lists(postings["gaps"].combine_chunks())
        prefix_sums = lengths_to_offsets(gaps)
        self._stride = 2 * reach
        bases = np.repeat(
            term_ids * self._stride - prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        self._entries = np.append(
            prefix_sums[1:] + bases, (vocab_size + 1) * self._stride
        )
        # The last count is a sentinel that keeps _NO_TERM from being chosen as the rarest term.
        self.counts = np.append(np.zeros(vocab_size, np.int64), reach)
        self.counts[term_ids] = np.diff(offsets)

    def positions(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all occurrences of the given terms as (index into ``terms``, position)."""
        row, entry = expand_ranges(
            self._entries.searchsorted(terms * self._stride), self.counts[terms]
        )
        return row, self._entries[entry] % self._stride

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's next position, or a value far past the segment end if it has none."""
        bases = terms * self._stride
        return self._entries[self._entries.searchsorted(bases + min_positions)] - bases


def _build_query_windows(
    term_ids: np.ndarray, counts: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each window's item index and term ids, right-padding short items with _NO_TERM."""
    item, start = expand_ranges(
        lengths_to_offsets(counts)[:-1], np.maximum(counts - window + 1, counts > 0)
    )
    terms = term_ids.astype(np.int64).take(
        start[:, None] + np.arange(window), mode="clip"
    )
    return item, np.where(np.arange(window) < counts[item, None], terms, _NO_TERM)


def _intersect(
    index: _PostingLists, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Match query windows against the posting lists and return (window, start, end) per match."""
    by_frequency = np.argsort(index.counts[terms], axis=1, kind="stable")
    row, position = index.positions(terms[np.arange(len(terms)), by_frequency[:, 0]])
    start = ((position - by_frequency[row, 0])[:, None] - np.arange(slop + 1)).ravel()
    row = np.repeat(row, slop + 1)[start >= 0]
    start = start[start >= 0]
    for offsets in by_frequency.T[1:]:
        term = terms[row, offsets[row]]
        expected = start + offsets[row]
        within_slop = (term == _NO_TERM) | (
            index.next_position(term, expected) <= expected + slop
        )
        row, start = row[within_slop], start[within_slop]

    # Every term is now within slop of its expected position. Verify that they are also in order.
    is_start = index.next_position(terms[row, 0], start) == start
    row, start = row[is_start], start[is_start]
    end = start + 1
    max_end = start + (terms != _NO_TERM).sum(axis=1)[row] + slop
    for column in terms.T[1:]:
        next_end = np.minimum(index.next_position(column[row], end), max_end) + 1
        end = np.where(column[row] == _NO_TERM, end, next_end)
    return row[end <= max_end], start[end <= max_end], end[end <= max_end]


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping (doc, item, exact, start, end) columns per (doc, item, exact) group."""
    matches = matches[:, np.lexsort(matches[3::-1])]
    group_offset = (
        np.cumsum(np.any([run_starts(row) for row in matches[:3]], axis=0)) << 32
    )
    max_end = np.maximum.accumulate(group_offset + matches[4])
    is_start = group_offset + matches[3] >= np.append(0, max_end[:-1])
    return np.vstack(
        [matches[:4, is_start], (max_end - group_offset)[np.roll(is_start, -1)]]
    )


def _match_passages(
    index: _PostingLists,
    bounds: np.ndarray,
    items: np.ndarray,
    terms: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Return the merged matches in a segment, given its document offsets in ``bounds``."""
    min_freq = index.counts[terms].min(axis=1)
    items = items[min_freq > 0]
    terms = terms[min_freq > 0]
    min_freq = min_freq[min_freq > 0]
    results = [np.zeros((5, 0), np.int64)]
    for chunk in weighted_chunks(min_freq * (slop + 1), _CANDIDATES_PER_STEP):
        row, start, end = _intersect(index, terms[chunk], slop)
        doc = np.searchsorted(bounds, start, "right") - 1
        exact = end - start == (terms[chunk] != _NO_TERM).sum(axis=1)[row]
        matches = np.stack(
            [doc, items[chunk][row], exact, start - bounds[doc], end - bounds[doc]]
        )
        results.append(_merge_matches(matches[:, end <= bounds[doc + 1]]))
    return _merge_matches(np.hstack(results))
