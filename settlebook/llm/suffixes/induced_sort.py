"""Build suffix and longest common prefix (LCP) arrays by induced sorting in bounded memory.

A leftmost S-type (LMS) position is one whose suffix is smaller than both neighbouring suffixes.
Once the LMS suffixes are sorted, an ascending sweep induces the L-type suffixes and a descending
sweep the S-type ones. To sort the LMS suffixes, each LMS substring (from one LMS position through
the next) is named by its rank, and the resulting reduced text, at most half as long, is sorted
recursively. See Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array
construction", 2011, and for the priority queues Bingmann, Fischer and Osipov, "Inducing suffix and
LCP arrays in external memory", 2013.

Scans of the text collect the symbols on both sides of each LMS position. These are cached in the
tuples, and every permutation goes through a queue, so file I/O is sequential. Three lookups remain,
each batched by block and done in file order: L/S-type runs and LMS substrings longer than the
cached symbols, the LCP at each bucket's L/S boundary, and two state values per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from settlebook.llm.common.arrays import chunks
from settlebook.llm.suffixes.external import (
    Array,
    Workspace,
    iter_reversed_blocks,
    iter_adjacent_pairs,
)
from settlebook.llm.suffixes.sweep import SweepBlock, InductionSweep
from settlebook.llm.suffixes.tuples import SymbolPacker, SuffixTuples
from settlebook.llm.suffixes.valleys import LmsPositions

SuffixArrayWithLcp = tuple[Array, Array]


def sort_suffixes(
    text: Array, alphabet_size: int, space: Workspace
) -> SuffixArrayWithLcp:
    """Return the suffix array and each suffix's LCP with the previous one in sorted order.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique sentinel, 0.
    """
    counts = np.zeros(alphabet_size, np.int32 if len(text) < 1 << 30 else np.int64)
    if len(text) == 1:
        return _sort_unique_symbols(np.zeros(1, counts.dtype), space)
    for chunk in chunks(len(text), space.block):
        counts += np.bincount(text[chunk], minlength=alphabet_size)
    return _RecursionLevel(text, counts, space).sort()


def _sort_unique_symbols(symbols: Array, space: Workspace) -> SuffixArrayWithLcp:
    """Sort the base case, where every symbol is unique and equals the rank of its suffix."""
    slices = chunks(len(symbols), space.block)
    updates = ((symbols[chunk], np.arange(chunk.start, chunk.stop)) for chunk in slices)
    return space.scatter(updates, len(symbols), symbols.dtype), space.zeros(
        len(symbols), symbols.dtype
    )


def _to_suffix_tuples(seeds: np.ndarray, lcp: np.ndarray) -> SuffixTuples:
    return SuffixTuples(seeds["symbol"], seeds["position"], lcp, seeds["before"])


class _RecursionLevel:
    """One level of the recursive sort, for a text with symbol frequencies ``counts``."""

    def __init__(self, text: Array, counts: Array, space: Workspace):
        self._text = text
        self._counts = counts
        self._space = space
        self._index = counts.dtype
        self._packing = SymbolPacker(text, len(counts))
        self._valleys = LmsPositions(self._packing, self._index, space)

    def sort(self) -> SuffixArrayWithLcp:
        """Return the suffix and LCP arrays of the text."""
        sweep_blocks = self._induce(
            self._sorted_valleys(*self._sort_names()), exact=True
        )
        size = stop = len(self._text)
        suffix_array = self._space.zeros(size, self._index)
        lcp = self._space.zeros(size, self._index)
        for block, _, _ in sweep_blocks:
            start = stop - block.size
            # The sentinel is induced as the predecessor of the first symbol, at position -1.
            suffix_array[start:stop] = np.where(
                block.position < 0, size - 1, block.position
            )[::-1]
            lcp[start + 1 : stop + 1] = block.lcp[::-1][: size - start - 1]
            stop = start
        return suffix_array, lcp

    def _induce(
        self, lms_suffixes: Iterator[SuffixTuples], exact: bool
    ) -> Iterator[SweepBlock]:
        """Induce the order of all suffixes from the LMS suffixes, returning the largest first.

        With ``exact``, the input must be sorted and have LCP values, and so does the result.
        Otherwise suffixes are sorted only up to their next LMS position and inherit its ``lcp``.
        """
        space = self._space
        record_dtype = np.dtype(
            list(zip(SuffixTuples._fields, SuffixTuples.dtypes(self._index)))
        )
        ascending_blocks = InductionSweep(
            self._packing, self._counts, space, True, exact
        ).run(lms_suffixes, exact)
        # Without LCPs, the descending sweep needs only the leftmost suffix of each L-type run.
        l_type_blocks = (
            block.take(np.flatnonzero(~is_seed & (is_last | exact)))
            for block, is_seed, is_last in ascending_blocks
        )
        l_type_suffixes = space.concatenate(
            (np.rec.fromarrays(block, record_dtype) for block in l_type_blocks),
            record_dtype,
        )

        def iter_descending() -> Iterator[SuffixTuples]:
            """Yield the L-type suffixes in reverse, with LCPs relative to the next larger one."""
            lcp = np.zeros(1, self._index)
            for tuples in iter_reversed_blocks(l_type_suffixes, space.block):
                lcp = np.append(lcp[-1], tuples["lcp"])
                yield _to_suffix_tuples(tuples, lcp[:-1] if exact else lcp[1:])

        return InductionSweep(self._packing, self._counts, space, False, exact).run(
            iter_descending(), True
        )

    def _sort_names(self) -> SuffixArrayWithLcp:
        reduced_text, counts = self._name_stretches()
        if len(counts) == len(reduced_text):
            return _sort_unique_symbols(reduced_text, self._space)
        return _RecursionLevel(reduced_text, counts, self._space).sort()

    def _sort_stretches(self) -> Array:
        """Return the LMS indices, sorted by LMS substring."""
        space, num_lms = self._space, len(self._valleys)
        # Induction from an LMS position ends at the previous one, so label seeds with that index.
        blocks = (
            np.arange(chunk.start, chunk.stop) for chunk in chunks(num_lms, space.block)
        )
        seeds = (
            _to_suffix_tuples(self._valleys.seeds_at(indices), (indices - 1) % num_lms)
            for indices in blocks
        )
        sweep_blocks = self._induce(seeds, exact=False)
        lms_indices = (
            block.lcp[is_last & ~is_seed] for block, is_seed, is_last in sweep_blocks
        )
        descending = space.concatenate(lms_indices, self._index)
        return space.concatenate(
            iter_reversed_blocks(descending, space.block), self._index
        )

    def _name_stretches(self) -> tuple[Array, Array]:
        """Dense-rank the LMS substrings and return the reduced text and its symbol counts."""
        space = self._space
        num_lms = len(self._valleys)
        lms_indices = self._sort_stretches()
        slices = list(chunks(num_lms, space.block))

        def iter_ranks() -> Iterator[np.ndarray]:
            yield (ranks := np.zeros(1, np.int64))
            overlapping = (
                lms_indices[chunk.start : chunk.stop + 1] for chunk in slices
            )
            for substrings in self._valleys.stretches(overlapping):
                previous = substrings[:-1]
                current = substrings[1:]
                length = current["length"] * (previous["length"] == current["length"])
                lcp = self._valleys.common_prefix(previous, current, length)
                yield (ranks := ranks[-1] + np.cumsum((length == 0) | (lcp < length)))

        sorted_ranks = space.concatenate(iter_ranks(), self._index)
        counts = space.zeros(int(sorted_ranks[-1:][0]) + 1, self._index)
        for ranks in (sorted_ranks[chunk] for chunk in slices):
            counts[ranks[0] : ranks[-1] + 1] += np.bincount(ranks - ranks[0])
        updates = ((lms_indices[chunk], sorted_ranks[chunk]) for chunk in slices)
        return space.scatter(updates, num_lms, self._index), counts

    def _sorted_valleys(
        self, reduced_sa: Array, reduced_lcp: Array
    ) -> Iterator[SuffixTuples]:
        """Map the reduced text's suffix and LCP arrays to sorted LMS suffixes and their LCPs."""
        lms = self._valleys
        block_size = -(-self._space.block // 2)
        # Adjacent LMS suffixes in sorted order first differ after their common LMS substrings.
        mismatch_indices = (
            np.append(previous, current)
            + np.tile(reduced_lcp[chunk.start + 1 : chunk.stop + 1], 2)
            for chunk, previous, current in iter_adjacent_pairs(reduced_sa, block_size)
        )
        yield _to_suffix_tuples(lms.seeds_at(reduced_sa[:1]), np.zeros(1, self._index))
        sorted_seeds = lms.seeds(
            current for _, _, current in iter_adjacent_pairs(reduced_sa, block_size)
        )
        for seeds, substrings in zip(
            sorted_seeds, lms.stretches(mismatch_indices), strict=True
        ):
            previous_substrings, current_substrings = np.split(substrings, 2)
            matched_length = current_substrings["position"] - seeds["position"]
            yield _to_suffix_tuples(
                seeds,
                matched_length
                + lms.common_prefix(current_substrings, previous_substrings),
            )
