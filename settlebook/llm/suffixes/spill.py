"""Bounded-memory arrays and priority queues backed by files in a task's spill directory.

The files are anonymous and are deleted when the task ends. Recovery from executor loss does not
depend on them.
"""

from __future__ import annotations

import mmap
import os
import sys
import tempfile
import weakref
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import IO

import numpy as np

Columns = Sequence[np.ndarray]


def get_spill_dir() -> str | None:
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None


class DiskArray:
    """An array backed by a memory-mapped file. Reads return copies.

    Random accesses are grouped into ranges of ``window`` items and processed in file order. Each
    window's pages are released before the next window is accessed.
    """

    def __init__(self, file: IO[bytes], dtype: np.dtype, window: int):
        file.flush()
        self._pages = mmap.mmap(file.fileno(), 0)
        self._items = np.frombuffer(self._pages, dtype)
        self._window = window
        self.dtype, self.nbytes = self._items.dtype, self._items.nbytes

    def __len__(self) -> int:
        return len(self._items)

    def __getitem__(self, indices: slice | np.ndarray) -> np.ndarray:
        if not isinstance(indices, slice):
            return self.take(indices)
        result = self._items[indices].copy()
        self._pages.madvise(mmap.MADV_DONTNEED)
        return result

    def __setitem__(
        self, indices: slice | np.ndarray, values: np.ndarray | int
    ) -> None:
        if isinstance(indices, slice):
            self._items[indices] = values
            self._pages.madvise(mmap.MADV_DONTNEED)
            return
        for group in self._by_window(indices):
            self._items[indices[group]] = np.broadcast_to(values, indices.shape)[group]

    def take(self, indices: np.ndarray, mode: str = "raise") -> np.ndarray:
        """Gather items like ``np.take``. Each column of 2-D ``indices`` refers to nearby items."""
        result = np.empty(indices.shape, self.dtype)
        for group in self._by_window(np.atleast_2d(indices)[0]):
            result[..., group] = self._items.take(indices[..., group], mode=mode)
        return result

    def _by_window(self, indices: np.ndarray) -> Iterator[np.ndarray | slice]:
        groups = [slice(None)]
        if len(indices) and np.ptp(indices) >= self._window:
            window_ids = (indices - indices.min()) // self._window
            order = _stable_argsort(window_ids)
            groups = np.split(order, np.flatnonzero(np.diff(window_ids[order])) + 1)
        for group in groups:
            yield group
            self._pages.madvise(mmap.MADV_DONTNEED)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, downcasting so that small keys use linear-time radix sort."""
    return np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")


def _merge_runs(runs: Sequence[Columns]) -> Columns:
    """Merge the runs into one, stably sorted by the first column."""
    columns = (
        runs[0] if len(runs) == 1 else [np.concatenate(parts) for parts in zip(*runs)]
    )
    if (columns[0][1:] >= columns[0][:-1]).all():
        return columns
    order = _stable_argsort(columns[0])
    return [column.take(order) for column in columns]


class _InMemoryRun:
    def __init__(self, columns: Columns):
        self.columns, self.size = columns, len(columns[0])

    def count(self, upper_bound: int, limit: int) -> int:
        keys = self.columns[0]
        return min(int(keys.searchsorted(keys.dtype.type(upper_bound))), limit)

    def pop(self, count: int) -> Columns:
        head = [column[:count] for column in self.columns]
        self.columns, self.size = [
            column[count:] for column in self.columns
        ], self.size - count
        return head


class _SpilledRun:
    """A sorted run spilled to its own file, in reverse order so each pop can truncate the file."""

    def __init__(self, columns: Columns):
        records = np.rec.fromarrays([column[::-1] for column in columns])
        self._record = records.dtype
        self.size = len(records)
        file = tempfile.TemporaryFile(dir=get_spill_dir())
        file.write(records)
        self._file = file.detach()
        weakref.finalize(self, self._file.close)

    def _read(self, row: int, num_bytes: int) -> bytes:
        return os.pread(
            self._file.fileno(),
            num_bytes,
            (self.size - 1 - row) * self._record.itemsize,
        )

    def _key(self, row: int) -> int:
        return int.from_bytes(self._read(row, self._record[0].itemsize), sys.byteorder)

    def count(self, upper_bound: int, limit: int) -> int:
        if self._key(0) >= upper_bound:
            return 0
        return bisect_left(range(min(self.size, limit)), upper_bound, key=self._key)

    def pop(self, count: int) -> Columns:
        records = np.frombuffer(
            self._read(count - 1, count * self._record.itemsize), self._record
        )
        self.size -= count
        self._file.truncate(self.size * self._record.itemsize)
        return [records[name][::-1] for name in self._record.names]


class DiskQueue:
    """A disk-backed min-priority queue with FIFO ordering for equal keys.

    Tuples are passed as columns of ``dtypes``; the first column holds the non-negative keys.
    Each push adds a sorted run. When the in-memory runs exceed ``resident_bytes``, they are merged
    and spilled to disk as one run. A pop merges the heads of all runs.
    """

    def __init__(self, dtypes: Sequence[np.dtype], block: int, resident_bytes: int):
        self.nothing = [np.zeros(0, dtype) for dtype in dtypes]
        self._block = block
        self._capacity = resident_bytes // sum(
            column.itemsize for column in self.nothing
        )
        self._stored: list[_SpilledRun] = []
        self._resident: list[_InMemoryRun] = []
        self._held = 0

    def __len__(self) -> int:
        return sum(run.size for run in self._stored + self._resident)

    def push(self, columns: Columns) -> None:
        if not len(columns[0]):
            return
        run = [
            np.asarray(column, template.dtype)
            for column, template in zip(columns, self.nothing)
        ]
        self._resident.append(_InMemoryRun(_merge_runs([run])))
        # Popped tuples still occupy memory until their run is merged.
        self._held += len(run[0])
        if self._held > self._capacity:
            self._merge_resident()

    def _merge_resident(self) -> None:
        merged = _merge_runs([self.nothing, *(run.columns for run in self._resident)])
        if len(merged[0]) <= self._capacity // 2:
            self._resident, self._held = [_InMemoryRun(merged)], len(merged[0])
            return
        self._stored.append(_SpilledRun(merged))
        self._resident, self._held = [], 0

    def pop(self, upper_bound: int) -> Columns:
        """Remove and return up to one block of tuples with keys less than ``upper_bound``.

        If more than one block of tuples qualifies, they must all have the same key.
        """
        heads, remaining = [], self._block
        for runs in (self._stored, self._resident):
            for run in runs:
                if remaining and (count := run.count(upper_bound, remaining)):
                    heads.append(run.pop(count))
                    remaining -= count
            runs[:] = [run for run in runs if run.size]
        return _merge_runs(heads) if heads else self.nothing
