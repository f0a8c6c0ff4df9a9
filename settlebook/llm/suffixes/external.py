"""Memory limits for a sort, and external-memory array operations that respect them.

Arrays within the limit are plain NumPy arrays; larger ones are disk-backed. To avoid random I/O
when permuting a disk-backed array, writes go through a priority queue that groups them by window.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import IO

import numpy as np

from settlebook.llm.common.arrays import chunks
from settlebook.llm.suffixes.spill import Columns, DiskArray, DiskQueue, get_spill_dir

Array = np.ndarray | DiskArray

# Indices below this limit fit in 16 bits, which NumPy radix-sorts in linear time.
_RADIX_SORT_LIMIT = 1 << 15


@dataclass(frozen=True)
class Workspace:
    """Memory limits for a sort.

    ``block`` is the number of items processed per step. Each array or queue holds at most
    ``resident_bytes`` in memory.
    """

    block: int = 1 << 17
    resident_bytes: int = 16 << 20

    def _window(self, dtype: np.dtype) -> int:
        return max(self.resident_bytes // np.dtype(dtype).itemsize, 1)

    def spool(self) -> IO[bytes]:
        """Create a temporary file that stays in memory until it exceeds the limit."""
        return tempfile.SpooledTemporaryFile(self.resident_bytes, dir=get_spill_dir())

    def queue(self, dtypes: Sequence[np.dtype]) -> DiskQueue:
        """Create a priority queue. It spills at half the limit because merging copies its runs."""
        return DiskQueue(dtypes, self.block, self.resident_bytes // 2)

    def zeros(self, length: int, dtype: np.dtype) -> Array:
        """Allocate a writable zero-filled array, on disk if it exceeds the limit."""
        if length <= self._window(dtype):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=get_spill_dir()) as file:
            file.truncate(length * np.dtype(dtype).itemsize)
            return DiskArray(file, dtype, self._window(dtype))

    def concatenate(self, arrays: Iterable[np.ndarray], dtype: np.dtype) -> Array:
        """Concatenate a stream of arrays. The result must be treated as read-only."""
        with self.spool() as file:
            for array in arrays:
                array = np.ascontiguousarray(array, dtype)
                if file.tell() + array.nbytes > self.resident_bytes:
                    file.rollover()
                file.write(array)
            if file.tell() > self.resident_bytes:
                return DiskArray(file, dtype, self._window(dtype))
            file.seek(0)
            return np.frombuffer(file.read(), dtype)

    def scatter(
        self, updates: Iterable[Columns], length: int, dtype: np.dtype
    ) -> Array:
        """Build an array from a stream of (indices, values) using sequential writes.

        Unassigned elements are zero.
        """
        window = self._window(dtype)

        def fill_window(chunk: slice, window_updates: Iterable[Columns]) -> np.ndarray:
            items = np.zeros(chunk.stop - chunk.start, dtype)
            for indices, values in window_updates:
                items.put(indices, values)
            return items

        if length <= window:
            return fill_window(slice(0, length), updates)
        windows = self._by_window(updates, length, window, dtype)
        return self.concatenate((fill_window(*group) for group in windows), dtype)

    def gather(
        self,
        read: Callable[[np.ndarray], np.ndarray],
        length: int,
        requests: Iterable[np.ndarray],
    ) -> Iterator[np.ndarray]:
        """Yield the result of ``read`` for each block of indices into files of ``length`` items.

        The files are read in sequential passes. Each pass serves about ``length // 2`` lookups,
        which bounds both the number of passes and the disk usage per pass.
        """
        requests, dtype = iter(requests), read(np.zeros(0, np.int64)).dtype

        def enumerate_lookups(bounds: list[int]) -> Iterator[Columns]:
            while (
                bounds[-1] <= length // 2
                and (indices := next(requests, None)) is not None
            ):
                bounds.append(bounds[-1] + len(indices))
                yield indices, np.arange(*bounds[-2:])

        def read_batch(
            start: int, indices: np.ndarray, lookup_ids: np.ndarray
        ) -> Columns:
            order = np.argsort(indices, kind="stable")
            return lookup_ids[order], read(indices[order].astype(np.int64) + start)

        window = min(self.block, self._window(dtype), _RADIX_SORT_LIMIT)
        while True:
            bounds = [0]
            windows = self._by_window(
                enumerate_lookups(bounds), length, window, np.int64
            )
            if len(bounds) == 1:
                return
            results = (
                read_batch(chunk.start, *batch)
                for chunk, batches in windows
                for batch in batches
            )
            yield from _iter_slices(self.scatter(results, bounds[-1], dtype), bounds)

    def _by_window(
        self, entries: Iterable[Columns], length: int, window: int, dtype: np.dtype
    ) -> Iterator[tuple[slice, Iterator[Columns]]]:
        """Enqueue all entries, then iterate over windows with their (relative indices, values)."""
        queue = self.queue(
            [*map(np.min_scalar_type, (length // window + 1, -window)), dtype]
        )
        for indices, values in entries:
            window_ids = indices // np.int64(window)
            queue.push([window_ids, indices - window_ids * window, values])

        def drain(window_id: int) -> Iterator[Columns]:
            while len((popped := queue.pop(window_id + 1))[0]):
                yield popped[1:]

        return (
            (chunk, drain(window_id))
            for window_id, chunk in enumerate(chunks(length, window))
        )


def _iter_slices(array: Array, bounds: Sequence[int]) -> Iterator[np.ndarray]:
    return (array[start:stop] for start, stop in pairwise(bounds))


def iter_adjacent_pairs(
    array: Array, block_size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield blocks of (slice, items, next items), covering every item except the last."""
    for chunk in chunks(len(array) - 1, block_size):
        items = array[chunk.start : chunk.stop + 1]
        yield chunk, items[:-1], items[1:]


def iter_reversed_blocks(array: Array, block_size: int) -> Iterator[np.ndarray]:
    """Yield all items in reverse order, one block at a time."""
    for chunk in chunks(len(array), block_size):
        yield array[len(array) - chunk.stop : len(array) - chunk.start][::-1]
