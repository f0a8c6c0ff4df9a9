"""Tokenizer vocabulary loading and encoder caching."""

from __future__ import annotations

import base64
import gc
import os
from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from pathlib import Path
from sys import getsizeof
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from settlebook.llm.common.arrays import binary_array, flatten_binary

# Pre-tokenization pattern for byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_FILE_BYTES = 64 << 20
IDLE_SECONDS = 10


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line has a base64-encoded token and its rank, which is its id."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def kept_while_in_use(load: Callable) -> Callable:
    """Cache the latest result across a worker's tasks, evicting it after ``IDLE_SECONDS`` idle."""
    cached_load = lru_cache(maxsize=1)(load)
    timers = []

    def evict() -> None:
        cached_load.cache_clear()
        gc.collect()

    @wraps(load)
    def wrapper(*args: Hashable):
        while timers:
            timers.pop().cancel()
        result = cached_load(*args)
        timers.append(timer := Timer(IDLE_SECONDS, evict))
        timer.daemon = True
        timer.start()
        return result

    return wrapper


class Memo(dict):
    """A memoization cache that is cleared once its entries reach ``max_bytes``.

    A cache hit is a plain dict lookup, which matters when it runs for every word in a corpus.
    """

    def __init__(self, compute: Callable, max_bytes: int):
        self._compute = compute
        self._max_bytes = self._room = max_bytes

    def __missing__(self, key: Hashable):
        if self._room <= 0:
            self.clear()
            self._room = self._max_bytes
        value = self[key] = self._compute(key)
        self._room -= getsizeof(key) + getsizeof(value)
        return value


def encode_by_word(
    texts: pa.Array, encode: Callable[[bytes], bytes], cut: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and row offsets for UTF-8 texts, encoding each distinct word once.

    ``encode`` must return ids packed as 32-bit integers. Texts are split before each space that
    begins or ends a whitespace run, and between a letter and a full stop or comma. Set ``cut`` to
    False for tokenizers that use context across these boundaries.
    """
    data, offsets = flatten_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if cut:
        is_space = data == ord(" ")
        is_graphic = (data > ord(" ")) & (data < 0x7F)
        # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
        is_non_whitespace = is_graphic | (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_punctuation = (data == ord(".")) | (data == ord(","))
        is_boundary[1:-1] = (
            is_graphic[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[1:]
        )
        is_boundary[:-2] |= is_space[:-1] & is_non_whitespace[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = binary_array(data, boundaries).dictionary_encode()
    encoded = list(map(encode, words.dictionary.to_numpy(zero_copy_only=False)))
    id_bytes, byte_offsets = flatten_binary(
        pa.array(encoded, pa.large_binary()).take(words.indices)
    )
    return (
        id_bytes.view(np.int32),
        byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
    )
