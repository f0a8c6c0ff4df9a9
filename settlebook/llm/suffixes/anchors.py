"""Anchors (minimizers): partition keys shared by identical windows and by most adjacent windows.

A window's anchor is the minimum hash of its fixed-length substrings (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). It only determines the window's shard. A hash collision sends unrelated
windows to the same shard, where exact comparison distinguishes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from settlebook.llm.common.arrays import (
    chunks,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
)
from settlebook.llm.suffixes.words import split_words

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 1 << 16


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    # Whether the anchor recurs within the run, in which case it may contain duplicate windows.
    recurs: np.ndarray


@cache
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _rolling_hashes(data: np.ndarray, length: int, capacity: int) -> np.ndarray:
    """Compute a polynomial rolling hash for each substring of ``length`` bytes."""
    powers, inverse_powers = _hash_powers(capacity + 1)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * inverse_powers[: len(data)], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * powers[
        length : len(data) + 1
    ]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _scan_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor change positions, new anchors and recurrence positions for each chunk.

    An anchor recurs when one occurrence slides out of the window but another is inside it.
    """
    capacity = _WINDOWS_PER_STEP + window
    for chunk in chunks(len(data) - window + 1, _WINDOWS_PER_STEP):
        start = max(chunk.start - 1, 0)
        hashes = _rolling_hashes(
            data[start : chunk.stop + window - 1], anchor_bytes, capacity
        )
        anchors = _sliding_minima(hashes, window - anchor_bytes + 1)
        is_change = run_starts(anchors)
        is_change[0] = chunk.start == 0
        changes = np.flatnonzero(is_change)
        recurs = (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_change[1:]
        yield changes + start, anchors[changes], np.flatnonzero(recurs) + start + 1


def stretches(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorRuns:
    """Group each text's windows into anchor runs. Texts must be at least one window long.

    Runs are capped at ``window`` windows, even if the text is a single repeating pattern.
    """
    changes, anchors, recurrences = map(
        np.concatenate, zip(*_scan_anchors(data, window, anchor_bytes))
    )
    limits = offsets[1:] - window + 1
    bounds = np.unique(np.concatenate([changes, offsets[:-1], limits]))
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    lengths = np.diff(bounds) * (bounds[:-1] < limits[rows])
    run, chunk_index = expand_ranges(np.zeros_like(lengths), -(-lengths // window))
    starts = bounds[run] + chunk_index * window
    ends = np.minimum(starts + window, bounds[run + 1])
    return AnchorRuns(
        row=rows[run],
        start=starts - offsets[rows[run]],
        windows=ends - starts,
        anchor=anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64),
        recurs=np.searchsorted(recurrences, ends)
        > np.searchsorted(recurrences, starts, "right"),
    )


def word_stretches(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_words: int
) -> AnchorRuns:
    """Return anchor runs of word windows with byte offsets, skipping texts shorter than a window."""
    words, hashes = split_words(data, offsets, xxh64_intdigest)
    counts = np.diff(words.offsets)
    has_window = counts >= window
    if not has_window.any():
        return AnchorRuns(*np.zeros((4, 0), np.int64), recurs=np.zeros(0, bool))
    hashes = hashes[np.repeat(has_window, counts)]
    runs = stretches(
        hashes, lengths_to_offsets(counts[has_window]), window, anchor_words
    )
    row = np.flatnonzero(has_window)[runs.row]
    byte_spans = words.in_bytes(words.offsets[row] + runs.start, runs.windows, window)
    return runs._replace(row=row, **byte_spans)
