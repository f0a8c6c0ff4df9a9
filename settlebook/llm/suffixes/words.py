"""Tokenize texts into words, defined as runs of bytes delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from settlebook.llm.common.arrays import binary_array, lengths_to_offsets


class WordSpans(NamedTuple):
    """The byte span of each word within its text, and each text's offset into the word arrays."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def in_bytes(
        self, first_word: np.ndarray, num_windows: np.ndarray, window: int
    ) -> dict[str, np.ndarray]:
        """Convert runs of ``window``-word windows to runs of byte windows with the same span."""
        start = self.starts[first_word]
        end = self.ends[first_word + num_windows + (window - 2)]
        return {"start": start, "windows": end - start - (window - 1)}


def split_words(
    data: np.ndarray, offsets: np.ndarray, encode_word: Callable[[bytes], int]
) -> tuple[WordSpans, np.ndarray]:
    """Split texts into word spans and IDs, calling ``encode_word`` once per distinct word."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[:-1] != is_word_byte[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    encoded = binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_ids = np.fromiter(map(encode_word, vocabulary), np.uint64, len(vocabulary))
    word_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(word_offsets))
    words = WordSpans(
        (starts - text_starts).astype(np.int32),
        (ends - text_starts).astype(np.int32),
        word_offsets,
    )
    return words, word_ids[encoded.indices.to_numpy()]
