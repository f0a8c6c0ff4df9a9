"""Tests for external-memory suffix sorting: disk arrays, scatter/gather and symbol packing."""

import os
import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm.suffixes.external import Workspace
from settlebook.llm.suffixes.induced_sort import sort_suffixes
from settlebook.llm.suffixes.shard import repeated_windows
from settlebook.llm.suffixes.spill import DiskArray
from settlebook.llm.suffixes.tuples import SymbolPacker
from tests.llm.support import random_text

TINY_WORKSPACE = Workspace(block=16, resident_bytes=256)
PROCESS_STATUS = Path("/proc/self/status")


def test_disk_array_reads_and_writes_match_numpy():
    disk_array = TINY_WORKSPACE.zeros(1000, np.int32)
    expected = np.zeros(1000, np.int32)
    indices = np.random.default_rng(0).permutation(1000)[:300]
    for array in (disk_array, expected):
        array[100:900] = np.arange(800)
        array[indices] = -indices
        array[indices[:9]] = 7
    assert isinstance(disk_array, DiskArray) and (disk_array[:] == expected).all()
    neighbors = indices + np.arange(-3, 4)[:, None]
    for mode in ("wrap", "clip"):
        assert (
            disk_array.take(neighbors, mode=mode) == expected.take(neighbors, mode=mode)
        ).all()
    assert not len(disk_array[indices[:0]])


def test_scatter_gather_round_trip_reads_in_few_sequential_passes():
    rng = np.random.default_rng(1)
    accessed_windows = []
    values = rng.random(1000)
    write_indices = rng.permutation(1000)
    read_indices = rng.integers(0, 1000, 3000)
    disk_array = TINY_WORKSPACE.scatter(
        zip(np.split(write_indices, 100), np.split(values[write_indices], 100)),
        1000,
        float,
    )
    assert (disk_array[:] == values).all()

    def tracked_read(indices: np.ndarray) -> np.ndarray:
        accessed_windows.extend(
            indices * disk_array.dtype.itemsize // TINY_WORKSPACE.resident_bytes
        )
        return disk_array[indices]

    gathered = TINY_WORKSPACE.gather(
        tracked_read, len(disk_array), np.split(read_indices, 200)
    )
    assert (np.stack(list(gathered)) == values[read_indices].reshape(200, -1)).all()
    assert np.count_nonzero(np.diff(accessed_windows) < 0) < 2 * len(
        read_indices
    ) / len(disk_array)


def test_queue_releases_disk_space_on_pop():
    queue = Workspace(block=100, resident_bytes=256).queue([np.int32, np.int64])
    queue.push([np.arange(400) % 4, np.arange(400)])
    (spilled_run,) = queue._stored
    for key in range(4):
        assert os.fstat(spilled_run._file.fileno()).st_size == 12 * (400 - 100 * key)
        assert queue.pop(key + 1)[1].tolist() == list(range(key, 400, 4))


@pytest.mark.parametrize("alphabet", [2, 258, 2**20, 2**40])
def test_symbols_unpack_nearest_first_until_exhausted(alphabet):
    text = np.append(
        np.random.default_rng(2).integers(0, alphabet, 50), [alphabet - 1] * 20
    )
    packer = SymbolPacker(text, alphabet)
    positions = np.arange(len(text))
    packed = packer.before(positions)
    for distance in range(1, packer.width + 1):
        assert packed.all() and (packer.first(packed) == np.roll(text, distance)).all()
        packed = packer.rest(packed)
    assert not packed.any()

    lookahead = packer.ahead(positions)
    matches = [
        np.roll(text, -depth) == np.roll(text, 1 - depth)
        for depth in range(packer.width)
    ]
    assert (
        packer.agreement(lookahead, np.roll(lookahead, 1))
        == np.cumprod(matches, 0).sum(0)
    ).all()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 20, 30, 31]), min_size=2, max_size=12))
def test_suffix_sort_handles_monotonic_runs_longer_than_packed_width(endpoints):
    monotonic_runs = (
        range(a, b, 1 if a < b else -1) or [a] * 20
        for a, b in zip(endpoints, endpoints[1:])
    )
    text = [symbol for run in monotonic_runs for symbol in run] + [0]
    suffix_array, _ = sort_suffixes(
        TINY_WORKSPACE.concatenate([text], np.uint16), 32, TINY_WORKSPACE
    )
    assert suffix_array[:].tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


class AccessCountingText:
    """Symbol array wrapper that counts non-sequential reads made through `take`."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        self._reached = -len(symbols)
        self.jumps = 0

    def __len__(self) -> int:
        return len(self._symbols)

    def __getitem__(self, key: slice) -> np.ndarray:
        return self._symbols[key]

    def take(self, indices: np.ndarray, mode: str = "raise") -> np.ndarray:
        positions = np.atleast_2d(indices)[0]
        self.jumps += np.count_nonzero(
            abs(np.diff(positions, prepend=self._reached)) > 64
        )
        self._reached = positions[-1] if len(positions) else self._reached
        return self._symbols.take(indices, mode=mode)


def test_suffix_sort_of_prose_needs_few_random_reads():
    text = AccessCountingText(
        np.frombuffer(random_text(Random(3), 30_000).encode() + b"\0", np.uint8)
    )
    sort_suffixes(text, 256, Workspace(block=4096))
    assert text.jumps < len(text) / 20


def peak_resident_bytes() -> int:
    return int(re.search(r"VmHWM:\s+(\d+) kB", PROCESS_STATUS.read_text())[1]) << 10


def search_random_shard(excerpts: int, space: Workspace) -> tuple[list[tuple], int]:
    """Search random 32 KB excerpts plus a copy of the first; return repeated runs and peak RSS."""
    constant_columns = {"start": [0], "windows": [(1 << 15) - 399], "copied": [False]}
    batches = (
        pa.record_batch(
            constant_columns
            | {"key": [key], "data": [Random(key % excerpts).randbytes(1 << 15)]}
        )
        for key in range(excerpts + 1)
    )
    result_batches = repeated_windows(batches, 400, space)
    runs = [
        tuple(row.values()) for batch in result_batches for row in batch.to_pylist()
    ]
    return runs, peak_resident_bytes()


@pytest.mark.skipif(
    not PROCESS_STATUS.exists(), reason="needs Linux's count of resident memory"
)
def test_shard_search_rss_growth_stays_below_text_size():
    workspace = Workspace(block=1 << 14, resident_bytes=1 << 20)
    n_excerpts = 256
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        _, baseline_rss = pool.submit(search_random_shard, 1, workspace).result()
        runs, peak_rss = pool.submit(
            search_random_shard, n_excerpts, workspace
        ).result()
    assert runs == [(key, 0, (1 << 15) - 399) for key in (0, n_excerpts)]
    text_bytes = 2 * (n_excerpts << 15)
    assert peak_rss - baseline_rss < text_bytes == 16 * workspace.resident_bytes
