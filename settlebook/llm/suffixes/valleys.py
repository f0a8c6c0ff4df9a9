"""Leftmost S-type (LMS) positions: those whose suffix is smaller than both neighbouring suffixes.

Only the positions are stored; everything else the sort needs is read from the text on demand.
LMS indices follow text order, so reads for nearby indices have good locality.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from settlebook.llm.suffixes.external import Workspace, iter_adjacent_pairs
from settlebook.llm.suffixes.sweep import common_prefix
from settlebook.llm.suffixes.tuples import SymbolPacker


class LmsPositions:
    """The LMS positions of ``packer.text``, indexed in text order. The last is the sentinel."""

    def __init__(self, packer: SymbolPacker, index_dtype: np.dtype, space: Workspace):
        self._packing = packer
        self._text = packer.text
        self._space = space
        self._positions = space.concatenate(self._find(), index_dtype)

    def __len__(self) -> int:
        return len(self._positions)

    def _find(self) -> Iterator[np.ndarray]:
        """Yield LMS positions: the last decrease in symbol value before an increase or the end."""
        change_positions = np.zeros(1, np.int64)
        is_decrease = np.zeros(1, bool)
        for chunk, previous, current in iter_adjacent_pairs(
            self._text, self._space.block
        ):
            change_offsets = np.flatnonzero(previous != current)
            change_positions = np.append(
                change_positions[-1], change_offsets + chunk.start + 1
            )
            is_decrease = np.append(
                is_decrease[-1], (previous > current)[change_offsets]
            )
            yield change_positions[:-1][is_decrease[:-1] & ~is_decrease[1:]]
        yield change_positions[-1:]

    def seeds(self, requests: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Read (symbol, position, before) seed records for each block of LMS indices."""
        return self._gather(self.seeds_at, requests)

    def seeds_at(self, indices: np.ndarray) -> np.ndarray:
        """Read seed records directly. Intended for LMS indices that are close together."""
        starts = self._positions.take(indices)
        columns = [self._text.take(starts), starts, self._packing.before(starts)]
        return np.rec.fromarrays(columns, names="symbol, position, before")

    def stretches(self, requests: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Read (position, length, ahead) LMS substring records for each block of LMS indices.

        The length includes the next LMS position, and ``ahead`` holds the packed leading symbols.
        """

        def read(indices: np.ndarray) -> np.ndarray:
            starts, ends = self._positions.take(
                indices + np.arange(2)[:, None], mode="clip"
            )
            columns = [starts, ends - starts + 1, self._packing.ahead(starts)]
            return np.rec.fromarrays(columns, names="position, length, ahead")

        return self._gather(read, requests)

    def _gather(
        self, read: Callable[[np.ndarray], np.ndarray], requests: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        if isinstance(self._text, np.ndarray) and isinstance(
            self._positions, np.ndarray
        ):
            return map(read, requests)
        return self._space.gather(read, len(self), requests)

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, enough: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute LCPs of LMS suffix pairs, reading the text only if all cached symbols match."""
        width = self._packing.width
        lcp = self._packing.agreement(left["ahead"], right["ahead"])
        rows = np.flatnonzero((lcp == width) & (enough is None or enough > width))
        resume_positions = (side["position"][rows] + width for side in (left, right))
        remaining = None if enough is None else enough[rows] - width
        lcp[rows] += common_prefix(self._text, *resume_positions, remaining)
        return lcp
