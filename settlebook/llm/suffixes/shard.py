"""Find repeated windows within a shard using its suffix array."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlebook.llm.common.arrays import (
    chunks,
    flatten_binary,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
)
from settlebook.llm.common.tasks import slice_batches
from settlebook.llm.suffixes.external import Array, Workspace
from settlebook.llm.suffixes.induced_sort import sort_suffixes
from settlebook.llm.suffixes.words import WordSpans, split_words
from settlebook.tasks import Batches

# Shard alphabet: the end-of-text sentinel, the excerpt separator, then the byte or word symbols.
END, SEPARATOR, FIRST_SYMBOL = range(3)


def repeated_windows(excerpts: Batches, window: int, space: Workspace) -> Batches:
    """Yield (key, start, windows) for each run of windows repeated within the shard.

    ``excerpts`` has the columns key, start, windows, data and copied. The copied flag marks
    excerpts that have a duplicate; their data may be null.
    """
    with space.spool() as metadata_file:
        text = space.concatenate(_concat_excerpts(excerpts, metadata_file), np.uint16)
        is_repeated = _mark_repeats(text, FIRST_SYMBOL + 256, window, space)
        end = metadata_file.tell()
        metadata_file.seek(0)
        while metadata_file.tell() < end:
            yield _find_repeated_spans(pickle.load(metadata_file), is_repeated)


def repeated_word_windows(excerpts: Batches, window: int, space: Workspace) -> Batches:
    """Yield word-level ``repeated_windows`` as byte spans. The vocabulary is held in memory."""
    vocabulary = defaultdict(count(FIRST_SYMBOL).__next__)
    with space.spool() as metadata_file:
        text = space.concatenate(
            _concat_excerpt_words(excerpts, metadata_file, vocabulary.__getitem__),
            np.int32,
        )
        is_repeated = _mark_repeats(text, FIRST_SYMBOL + len(vocabulary), window, space)
        end = metadata_file.tell()
        metadata_file.seek(0)
        while metadata_file.tell() < end:
            yield _find_repeated_word_spans(
                *pickle.load(metadata_file), window, is_repeated
            )


def _concat_excerpts(
    excerpts: Batches, metadata_file: IO[bytes]
) -> Iterator[np.ndarray]:
    """Yield the shard's text and write each excerpt's metadata and offset to ``metadata_file``."""
    text_length = 0
    for batch in slice_batches(excerpts):
        shard_offsets = text_length + lengths_to_offsets(
            pc.binary_length(batch["data"]).fill_null(-1).to_numpy() + 1
        )
        # Copy the rows with take(); pickling a slice would serialize the whole underlying batch.
        metadata = batch.drop_columns("data").take(np.arange(batch.num_rows))
        pickle.dump(
            metadata.append_column("place", pa.array(shard_offsets[:-1])), metadata_file
        )
        text_length = shard_offsets[-1]
        content, offsets = flatten_binary(batch["data"].drop_null())
        yield np.insert(
            content.astype(np.uint16) + FIRST_SYMBOL, offsets[1:], SEPARATOR
        )
    yield np.array([END])


def _concat_excerpt_words(
    excerpts: Batches, metadata_file: IO[bytes], encode_word: Callable[[bytes], int]
) -> Iterator[np.ndarray]:
    """Like ``_concat_excerpts``, but emit one symbol per word and also record the word spans."""
    text_length = 0
    for batch in slice_batches(excerpts):
        words, symbols = split_words(
            *flatten_binary(batch["data"].fill_null(b"")), encode_word
        )
        word_counts = np.diff(words.offsets)
        shard_offsets = text_length + lengths_to_offsets(
            word_counts + (word_counts > 0)
        )
        metadata = batch.drop_columns("data").take(np.arange(batch.num_rows))
        pickle.dump(
            (metadata.append_column("place", pa.array(shard_offsets[:-1])), words),
            metadata_file,
        )
        text_length = shard_offsets[-1]
        yield np.insert(
            symbols.astype(np.int32), words.offsets[1:][word_counts > 0], SEPARATOR
        )
    yield np.array([END])


def _mark_repeats(
    text: Array, alphabet_size: int, window: int, space: Workspace
) -> Array:
    """Flag positions whose suffix has an LCP of at least ``window`` with a sorted neighbour."""
    suffix_array, lcp = sort_suffixes(text, alphabet_size, space)

    def iter_updates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in chunks(len(text), space.block):
            positions = suffix_array[chunk]
            is_match = np.append(lcp[chunk.start : chunk.stop + 1] >= window, False)
            repeated = positions[(is_match[:-1] | is_match[1:])[: len(positions)]]
            yield repeated, np.ones(len(repeated), bool)

    return space.scatter(iter_updates(), len(text), bool)


def _find_repeated_spans(
    metadata: pa.RecordBatch, is_repeated: Array
) -> pa.RecordBatch:
    start, shard_offset, windows, has_duplicate = (
        metadata[name].to_numpy(zero_copy_only=False)
        for name in ("start", "place", "windows", "copied")
    )
    row, position = expand_ranges(shard_offset, windows * ~has_duplicate)
    matches = np.flatnonzero(is_repeated[position])
    span_starts = np.flatnonzero(
        run_starts(position[matches] - np.arange(len(matches)))
    )
    row = row[matches[span_starts]]
    position = position[matches[span_starts]]
    duplicate_rows = np.flatnonzero(has_duplicate)
    spans = {
        "key": metadata["key"].take(np.append(row, duplicate_rows)),
        "start": np.append(
            start[row] + position - shard_offset[row], start[duplicate_rows]
        ).astype(np.int32),
        "windows": np.append(
            np.diff(span_starts, append=len(matches)), windows[duplicate_rows]
        ).astype(np.int32),
    }
    return pa.record_batch(spans)


def _find_repeated_word_spans(
    metadata: pa.RecordBatch, words: WordSpans, window: int, is_repeated: Array
) -> pa.RecordBatch:
    word_metadata = {
        "key": np.arange(metadata.num_rows),
        "start": words.offsets[:-1],
        "windows": np.diff(words.offsets) - (window - 1),
        "place": metadata["place"],
        "copied": metadata["copied"],
    }
    unique_excerpts = pa.record_batch(word_metadata).filter(
        pc.invert(metadata["copied"])
    )
    row, first_word, windows = (
        column.to_numpy()
        for column in _find_repeated_spans(unique_excerpts, is_repeated).columns
    )
    spans = {
        "key": metadata["key"].take(row),
        **words.in_bytes(first_word, windows, window),
    }
    spans["start"] += metadata["start"].to_numpy()[row]
    duplicates = metadata.filter(metadata["copied"])
    return pa.record_batch(
        {
            name: pa.concat_arrays([pa.array(spans[name]), duplicates[name]])
            for name in spans
        }
    )
