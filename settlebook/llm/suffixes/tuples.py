"""Suffix tuples that cache nearby symbols to avoid text lookups during a sweep."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from settlebook.llm.suffixes.external import Array

_MAX_PACKED_SYMBOLS = 8


class SuffixTuples(NamedTuple):
    """A columnar batch of suffix tuples.

    Each tuple holds a suffix's first symbol, its position, its longest common prefix (LCP) with the
    previous tuple, and the symbols preceding it in the text, packed by ``SymbolPacker.before``.
    """

    symbol: np.ndarray
    position: np.ndarray
    lcp: np.ndarray
    before: np.ndarray

    @property
    def size(self) -> int:
        return len(self.symbol)

    def take(self, rows: np.ndarray | slice) -> SuffixTuples:
        return SuffixTuples(*(column[rows] for column in self))

    @staticmethod
    def stack(batches: Sequence[SuffixTuples]) -> SuffixTuples:
        return SuffixTuples(*map(np.concatenate, zip(*batches)))

    @staticmethod
    def dtypes(index_dtype: np.dtype) -> list[np.dtype]:
        """Return the column dtypes for positions of type ``index_dtype``."""
        return [index_dtype, index_dtype, index_dtype, np.int64]


class SymbolPacker:
    """Bit-packs ``width`` consecutive symbols into an int64, with the nearest in the lowest bits.

    Symbols are stored as ``symbol + 1``, so a packed value of zero means none remain. Indexing
    wraps around: the last symbol of the text precedes the first.
    """

    def __init__(self, text: Array, alphabet_size: int):
        self.text = text
        self.bits = alphabet_size.bit_length()
        self.width = min(63 // self.bits, _MAX_PACKED_SYMBOLS)

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Pack the symbols preceding each position."""
        return self._pack(positions, -1 - np.arange(self.width))

    def ahead(self, positions: np.ndarray) -> np.ndarray:
        """Pack the symbols starting at each position."""
        return self._pack(positions, np.arange(self.width))

    def _pack(self, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(positions), np.int64)
        for symbols in self.text.take(positions + offsets[::-1, None], mode="wrap"):
            packed <<= self.bits
            packed += symbols
            packed += 1
        return packed

    def first(self, packed: np.ndarray) -> np.ndarray:
        """Unpack the nearest symbol from each packed value."""
        return (packed & ((1 << self.bits) - 1)) - 1

    def rest(self, packed: np.ndarray) -> np.ndarray:
        """Return the packed values with the nearest symbol shifted out."""
        return packed >> self.bits

    def agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the symbols before the first mismatch in each pair of packed values."""
        diff_bits = left ^ right
        lowest_bit = np.frexp(diff_bits & -diff_bits)[1] - 1
        return np.where(diff_bits != 0, lowest_bit // self.bits, self.width).astype(
            np.int64
        )
