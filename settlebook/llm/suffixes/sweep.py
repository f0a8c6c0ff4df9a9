"""One sweep of induced sorting, which derives the order of preceding suffixes from sorted seeds.

Suffixes with the same first symbol are ordered by the suffixes that follow that symbol. A sweep
therefore pops suffixes from a priority queue in order and pushes each one's predecessor, the suffix
starting one position earlier. The new tuple stores its longest common prefix (LCP) with the
previous tuple pushed to the same bucket: one plus the minimum LCP seen in between (Fischer,
"Inducing the LCP-array", 2011). It also caches its preceding symbols to avoid text lookups.

To vectorize the work, each step pops as many whole buckets as fit in a block. Predecessors that
belong to those same buckets bypass the queue and are inserted directly into the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from settlebook.llm.common.arrays import run_starts
from settlebook.llm.suffixes.external import Array, Workspace
from settlebook.llm.suffixes.tuples import SymbolPacker, SuffixTuples

# Suffix origins, in their sort order within a bucket.
QUEUED, PLACED, SEED = range(3)


def common_prefix(
    text: Array, left: np.ndarray, right: np.ndarray, enough: np.ndarray | None = None
) -> np.ndarray:
    """Compute LCPs of distinct suffixes directly, stopping once ``enough`` symbols match."""
    lcp = np.zeros(len(left), np.int64)
    active, depth = np.arange(len(left)), 0
    while len(active):
        width = max(1, min(depth, 4096 // len(active)))
        offsets = np.arange(depth, depth + width)[:, None]
        symbols = [
            text.take(side[active] + offsets, mode="clip") for side in (left, right)
        ]
        is_match = np.equal(*symbols)
        if width > 1:
            is_match = np.logical_and.accumulate(is_match)
        lcp[active] = depth + is_match.sum(axis=0)
        depth += width
        active = active[
            is_match[-1] if enough is None else is_match[-1] & (enough[active] > depth)
        ]
    return lcp


def range_minima(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum of each range ``values[left + 1 : right + 1]``. None may be empty."""
    minima = values[right]
    queries = np.flatnonzero(right - left > 1)
    table = values
    width = 1
    while len(queries):
        low, high = left[queries] + 1, right[queries] + 1
        minima[queries] = np.minimum(table[low], table[high - width])
        queries = queries[high - low > 2 * width]
        table = np.minimum(table[:-width], table[width:])
        width *= 2
    return minima


def _order_by_successors(
    group: np.ndarray, successor: np.ndarray, num_roots: int
) -> np.ndarray:
    """Argsort items by group. Within a group, roots (the first ``num_roots`` items) keep their
    order, and the other items are ordered by their successors using prefix doubling."""
    order = np.argsort(group, kind="stable")
    indices = np.arange(len(order))
    rank = np.empty_like(order)
    rank[order] = np.maximum.accumulate(
        indices * (run_starts(group[order]) | (order < num_roots))
    )
    tied = indices[order >= num_roots]
    jump = successor.copy()
    while len(tied):
        items = order[tied]
        key = rank[items] * len(order) + rank[jump[items]]
        key_order = np.argsort(key, kind="stable")
        order[tied] = items = items[key_order]
        is_first = run_starts(key[key_order])
        rank[items] = np.maximum.accumulate(tied * is_first)
        jump[items] = jump[jump[items]]
        tied = tied[~(is_first & np.append(is_first[1:], True))]
    return order


class SweepBlock(NamedTuple):
    """A sorted block of suffixes, with masks for seeds and suffixes that induce no predecessor."""

    suffixes: SuffixTuples
    is_seed: np.ndarray
    is_last: np.ndarray


class InductionSweep:
    """An ascending or descending sweep over ``packer.text``, with symbol frequencies ``counts``.

    A descending sweep reverses the alphabet so that both directions share one implementation. If
    ``with_lcp`` is false, it only sorts, and each tuple inherits its seed's ``lcp`` as a label.
    """

    def __init__(
        self,
        packer: SymbolPacker,
        counts: Array,
        space: Workspace,
        ascending: bool,
        with_lcp: bool,
    ):
        self._packing = packer
        self._text = packer.text
        self._counts = counts
        self._space = space
        self._upwards = ascending
        self._with_lcp = with_lcp
        self._dtype = dtype = counts.dtype.type
        self._alphabet = len(counts)
        self._queue, self._seeds = (
            space.queue(SuffixTuples.dtypes(dtype)) for _ in range(2)
        )
        self._last = (-1, 0, False)
        # Per bucket: the last step that pushed to it and the minimum LCP in the rest of that step.
        # Per step: the minimum LCP across all later steps.
        self._pushed_in = space.zeros(len(counts), dtype)
        self._least_after_push = space.zeros(len(counts), dtype)
        self._least_after_step = np.zeros(1, dtype)

    def run(
        self, seeds: Iterator[SuffixTuples], presorted: bool
    ) -> Iterator[SweepBlock]:
        """Yield the seeds and all suffixes induced from them, in sweep order.

        If ``presorted``, seeds are read only one block ahead so they do not accumulate on disk.
        """

        def pop_queued(upper_bound: int) -> SuffixTuples:
            return SuffixTuples(*self._queue.pop(upper_bound))

        def pop_seeds(upper_bound: int) -> SuffixTuples:
            while not (presorted and len(self._seeds) >= self._space.block):
                if (batch := next(seeds, None)) is None:
                    break
                self._seeds.push(batch._replace(symbol=self._oriented(batch.symbol)))
            return SuffixTuples(*self._seeds.pop(upper_bound))

        empty, low = SuffixTuples(*self._queue.nothing), 0
        while low < self._alphabet:
            high = low + self._buckets_in_block(low)
            if high > low:
                queued = pop_queued(high)
                seed_block = pop_seeds(high)
                if queued.size or seed_block.size:
                    yield self._step(queued, seed_block, high)
            else:
                high = low + 1
                while (queued := pop_queued(high)).size:
                    yield self._step(queued, empty, low)
                while (seed_block := pop_seeds(high)).size:
                    yield self._step(empty, seed_block, low)
            low = high

    def _buckets_in_block(self, low: int) -> int:
        """Count the whole buckets, starting at ``low``, that fit in one block."""
        block_size = self._space.block
        stop = self._alphabet - low
        if self._upwards:
            sizes = self._counts[low : low + block_size]
        else:
            sizes = self._counts[max(stop - block_size, 0) : stop][::-1]
        return int(sizes.cumsum().searchsorted(block_size, "right"))

    def _oriented(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(self._dtype, copy=False)
        return symbols if self._upwards else self._alphabet - 1 - symbols

    def _induced(
        self, suffixes: SuffixTuples, is_seed: np.ndarray | bool
    ) -> np.ndarray:
        """Return each suffix's preceding symbol, or -1 if this sweep skips that predecessor.

        Exhausted symbol caches are refilled in place.
        """
        if len(exhausted := np.flatnonzero(suffixes.before == 0)):
            suffixes.before[exhausted] = self._packing.before(
                suffixes.position[exhausted]
            )
        prev_symbol = self._oriented(self._packing.first(suffixes.before))
        return (prev_symbol + 1) * (prev_symbol >= suffixes.symbol + is_seed) - 1

    def _predecessors(
        self, suffixes: SuffixTuples, rows: np.ndarray, symbol: np.ndarray
    ) -> SuffixTuples:
        cached_symbols = self._packing.rest(suffixes.before[rows])
        return SuffixTuples(
            symbol, suffixes.position[rows] - 1, suffixes.lcp[rows], cached_symbols
        )

    def _step(self, queued: SuffixTuples, seeds: SuffixTuples, high: int) -> SweepBlock:
        """Sort a block containing all remaining suffixes in the buckets below ``high``."""
        block, is_seed = self._merge(queued, seeds)
        induced = self._induced(block, is_seed)
        if ((induced >= 0) & (induced < high)).any():
            block, is_seed, induced = self._place(block, is_seed, induced, high)
        self._last = (block.symbol[-1], block.position[-1], is_seed[-1])
        self._push(block, induced, high)
        return SweepBlock(block, is_seed, induced < 0)

    def _merge(
        self, queued: SuffixTuples, seeds: SuffixTuples
    ) -> tuple[SuffixTuples, np.ndarray]:
        combined = SuffixTuples.stack([queued, seeds])
        order = np.argsort(combined.symbol, kind="stable")
        block = combined.take(order)
        is_seed = order >= queued.size
        if self._with_lcp:
            last_symbol, last_position, last_is_seed = self._last
            is_bucket_start = run_starts(block.symbol)
            origin_changed = run_starts(is_seed)
            is_bucket_start[0], origin_changed[0] = (
                block.symbol[0] != last_symbol,
                is_seed[0] != last_is_seed,
            )
            boundaries = np.flatnonzero(origin_changed & ~is_bucket_start)
            prev_positions = np.where(
                boundaries > 0, block.position[boundaries - 1], last_position
            )
            block.lcp[boundaries] = common_prefix(
                self._text, prev_positions, block.position[boundaries]
            )
            block.lcp[is_bucket_start] = 0
        return block, is_seed

    def _place(
        self, roots: SuffixTuples, is_seed: np.ndarray, induced: np.ndarray, high: int
    ) -> tuple[SuffixTuples, np.ndarray, np.ndarray]:
        """Insert the predecessor chains that stay in buckets below ``high`` into a sorted block."""
        levels = [roots]
        successors = [np.arange(roots.size)]
        induced_by_level = [induced]
        offset = 0
        while len(
            rows := np.flatnonzero(
                (induced_by_level[-1] >= 0) & (induced_by_level[-1] < high)
            )
        ):
            successors.append(rows + offset)
            offset += levels[-1].size
            levels.append(
                self._predecessors(levels[-1], rows, induced_by_level[-1][rows])
            )
            induced_by_level.append(self._induced(levels[-1], False))
        suffixes = SuffixTuples.stack(levels)
        successor = np.concatenate(successors)
        origin = np.full(suffixes.size, PLACED)
        origin[: roots.size] = np.where(is_seed, SEED, QUEUED)
        order = _order_by_successors(
            suffixes.symbol * np.int64(3) + origin, successor, roots.size
        )
        block = suffixes.take(order)
        origin = origin[order]
        if self._with_lcp:
            new_pairs = np.flatnonzero((origin[1:] == PLACED) | (origin[:-1] == PLACED))
            block.lcp[new_pairs + 1] = self._follow(
                suffixes, successor, roots, order[new_pairs], order[new_pairs + 1]
            )
        return block, origin == SEED, np.concatenate(induced_by_level)[order]

    def _follow(
        self,
        suffixes: SuffixTuples,
        successor: np.ndarray,
        roots: SuffixTuples,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by following both successor chains to their roots."""
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        while len(active):
            left_rows = left[active]
            right_rows = right[active]
            both_placed = np.minimum(left_rows, right_rows) >= roots.size
            active = active[
                both_placed
                & (suffixes.symbol[left_rows] == suffixes.symbol[right_rows])
            ]
            left[active], right[active] = (
                successor[left[active]],
                successor[right[active]],
            )
            lcp[active] += 1
        same_bucket = suffixes.symbol[left] == suffixes.symbol[right]
        is_root_pair = same_bucket & (np.maximum(left, right) < roots.size)
        lcp[is_root_pair] += range_minima(
            roots.lcp, left[is_root_pair], right[is_root_pair]
        )
        is_boundary = same_bucket & ~is_root_pair
        positions = (
            suffixes.position[left[is_boundary]],
            suffixes.position[right[is_boundary]],
        )
        lcp[is_boundary] += common_prefix(self._text, *positions)
        return lcp

    def _push(self, block: SuffixTuples, induced: np.ndarray, high: int) -> None:
        rows = np.flatnonzero(induced >= high)
        sort_keys = induced[rows].astype(np.min_scalar_type(self._alphabet))
        rows = rows[np.argsort(sort_keys, kind="stable")]
        predecessors = self._predecessors(block, rows, induced[rows])
        if self._with_lcp:
            predecessors = predecessors._replace(
                lcp=self._carried(block.lcp, rows, predecessors.symbol)
            )
        self._queue.push(predecessors)

    def _carried(
        self, lcp: np.ndarray, rows: np.ndarray, symbol: np.ndarray
    ) -> np.ndarray:
        """Compute LCPs for the tuples that ``rows`` induce into the buckets given by ``symbol``."""
        is_first = run_starts(symbol)
        is_last = np.roll(is_first, -1)
        buckets = symbol[is_first]
        min_lcp = range_minima(lcp, np.where(is_first, -1, np.roll(rows, 1)), rows)
        min_between_steps = self._least_after_step[self._pushed_in[buckets]]
        min_before_block = np.minimum(
            self._least_after_push[buckets], min_between_steps
        )
        min_lcp[is_first] = np.minimum(min_lcp[is_first], min_before_block)

        infinity = self._dtype(len(self._text))
        tail_minima = np.append(np.minimum.accumulate(lcp[::-1])[::-1], infinity)
        self._least_after_push[buckets] = tail_minima[rows[is_last] + 1]
        self._pushed_in[buckets] = len(self._least_after_step)
        step_minima = np.minimum(self._least_after_step, tail_minima[0])
        self._least_after_step = np.append(step_minima, infinity)
        return min_lcp + 1
