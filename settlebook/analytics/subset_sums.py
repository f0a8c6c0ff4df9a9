"""Determine within a single task whether zero, one or multiple subsets of debts sum to a target.

Reachable sums are stored in a dynamic programming (DP) table as intervals of consecutive cents. A
few large debts produce few intervals, and many small ones produce intervals that merge, so the cost
is independent of the magnitude of the amounts. Debts whose sums no longer fit in the table are
searched depth-first against it.

Prices often share trailing digits, so their sums fall into few residue classes and never merge into
intervals. The search therefore tracks the minimum and maximum sum of the remaining debts per class.
These bounds prune most targets immediately and guide the search to where solutions are densest.

Results are exact and memory is bounded. As with any exact method, some targets take exponential
time; those searches can be stopped and distributed to other tasks with ``split_subproblem``.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from math import gcd, inf, lcm
from typing import NamedTuple

import numpy as np

# Each debt is a pair of (amount in cents, number of orders owing that amount).
Debts = Sequence[tuple[int, int]]

MULTIPLE_SOLUTIONS = 2
MAX_TABLE_RUNS = 1 << 19

_LOT = 7
_RESIDUE_CELLS = 1 << 22
_PRICE_STEPS = (10_000, 1000, 100, 10, 1)
_INFINITY = 4 * 10**18
_EMPTY_INTERVALS = np.zeros((2, 0), np.int64)


class Subproblem(NamedTuple):
    """The remaining target after selecting ``parts``; ``ways`` counts the selections leading to it."""

    rest: int
    ways: int
    parts: list[int]


def count_subsets(
    debts: Debts,
    targets: Sequence[int],
    max_intervals: int = MAX_TABLE_RUNS,
    steps: float = inf,
) -> list[int | None]:
    """Count the subsets of orders that sum to each target: 0, 1 or ``MULTIPLE_SOLUTIONS``.

    The count is None if the target is still unresolved after trying ``steps`` partial sums.
    """
    remaining_total = sum(amount * num_orders for amount, num_orders in debts)
    # A target and its complement have the same number of subsets, so solve for the smaller one.
    reduced_targets = np.array(
        [min(target, remaining_total - target) for target in targets]
    )
    # Process orders of the same amount in small chunks to limit table growth per step.
    # One more order than fits in the target is enough to detect multiple solutions.
    capped_debts = [
        (amount, min(num_orders, int(reduced_targets.max()) // amount + 1))
        for amount, num_orders in debts
    ]
    chunks = [
        (amount, min(n, _LOT))
        for amount, num_orders in capped_debts
        for n in range(num_orders, 0, -_LOT)
    ]
    # Process round amounts last: if only they remain, their common divisor prunes most targets.
    pending_debts = sorted(
        chunks, key=lambda debt: (gcd(debt[0], 10_000), debt), reverse=True
    )
    reachable = np.array([[0], [1]])
    ambiguous = _EMPTY_INTERVALS
    table_debts = []
    counts = _count_ways(reachable, ambiguous, reduced_targets)
    while (
        pending_debts
        and (counts < MULTIPLE_SOLUTIONS).any()
        and reachable.size + ambiguous.size <= 2 * max_intervals
    ):
        (amount, num_orders), unresolved = (
            pending_debts.pop(),
            reduced_targets[counts < MULTIPLE_SOLUTIONS],
        )
        remaining_total -= amount * num_orders
        if amount <= unresolved.max():
            sum_range = (
                max(int(unresolved.min()) - remaining_total, 0),
                int(unresolved.max()) + 1,
            )
            reachable, ambiguous = _add_debt(
                reachable, ambiguous, amount, num_orders, *sum_range
            )
            counts = np.maximum(
                counts, _count_ways(reachable, ambiguous, reduced_targets)
            )
            table_debts.append((amount, num_orders))
    if not pending_debts or (counts == MULTIPLE_SOLUTIONS).all():
        return counts.tolist()
    search = _DepthFirstSearch(
        reachable,
        ambiguous,
        table_debts,
        pending_debts,
        int(reduced_targets[counts < MULTIPLE_SOLUTIONS].max()),
    )
    return [
        count if count == MULTIPLE_SOLUTIONS else search.count(target, steps)
        for target, count in zip(reduced_targets.tolist(), counts.tolist())
    ]


def split_subproblem(
    debts: Debts, subproblem: Subproblem, min_children: int
) -> tuple[int, list[Subproblem]]:
    """Branch on the last debts until there are at least ``min_children`` subproblems or branching ends.

    Returns the number of debts not yet branched on, and the child subproblems. Together, their
    solutions are those of the original subproblem.
    """
    num_free = len(debts)
    remaining_total = sum(amount * num_orders for amount, num_orders in debts)
    children = [subproblem]
    while num_free and 0 < len(children) < min_children:
        num_free -= 1
        (amount, num_orders), next_level = debts[num_free], {}
        remaining_total -= amount * num_orders
        for target, ways, parts in children:
            for num_selected in range(
                max(-((remaining_total - target) // amount), 0),
                min(num_orders, target // amount) + 1,
            ):
                remainder = target - num_selected * amount
                is_ambiguous = 0 < num_selected < num_orders or remainder in next_level
                selected = [*parts, amount] if num_selected else parts
                next_level[remainder] = Subproblem(
                    remainder, MULTIPLE_SOLUTIONS if is_ambiguous else ways, selected
                )
        children = list(next_level.values())
    return num_free, children


def find_unique_subset(debts: Debts, target: int) -> list[int]:
    """Return the amounts in the unique subset that sums to ``target``.

    Because the subset is unique, it includes every order of each returned amount.
    """
    if (
        complement := sum(amount * num_orders for amount, num_orders in debts) - target
    ) < target:
        return sorted(
            {amount for amount, _ in debts} - {*find_unique_subset(debts, complement)}
        )
    selected = []
    while target:
        debts = [debt for debt in debts if debt[0] * debt[1] <= target]
        prefix_length = bisect_left(
            range(len(debts)), 1, key=lambda n: count_subsets(debts[:n], [target])[0]
        )
        *debts, (amount, num_orders) = debts[:prefix_length]
        selected.append(amount)
        target -= amount * num_orders
    return sorted(selected)


def _covered_intervals(
    intervals: Sequence[np.ndarray], min_coverage: int, low: int, high: int
) -> np.ndarray:
    """Return the ranges in [low, high) covered at least ``min_coverage`` times, as start and end rows."""
    starts, ends = np.sort(np.hstack(intervals), kind="stable").clip(low, high)
    starts = starts[min_coverage - 1 :]
    ends = ends[: len(ends) - min_coverage + 1]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return np.stack([starts[is_gap[:-1]], ends[is_gap[1:]]])


def _add_debt(
    reachable: np.ndarray,
    ambiguous: np.ndarray,
    amount: int,
    num_orders: int,
    low: int,
    high: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Add a debt to the DP table, returning all reachable sums and those with multiple solutions.

    Selecting some but not all orders of the same amount always gives multiple solutions.
    """
    partial_selections = [
        reachable + num_selected * amount
        for num_selected in range(1, min(num_orders, high // amount + 1))
    ]
    full_amount = min(amount * num_orders, high)
    all_or_none = [reachable, reachable + full_amount]
    next_ambiguous = [
        ambiguous,
        ambiguous + full_amount,
        *partial_selections,
        _covered_intervals(all_or_none, 2, low, high),
    ]
    return _covered_intervals(
        all_or_none + partial_selections, 1, low, high
    ), _covered_intervals(next_ambiguous, 1, low, high)


def _count_ways(
    reachable: np.ndarray, ambiguous: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    return sum(
        starts.searchsorted(targets, "right") - ends.searchsorted(targets, "right")
        for starts, ends in (reachable, ambiguous)
    )


def _modulus(debts: Debts, num_rows: int) -> int:
    """Choose the finest modulus for which ``num_rows`` rows of bounds fit in ``_RESIDUE_CELLS``.

    Candidates are based on the price steps and the GCD of the differences between debts.
    """
    difference_gcd = gcd(*(amount - debts[0][0] for amount, _ in debts)) or 1
    candidates = [*(lcm(difference_gcd, step) for step in _PRICE_STEPS), *_PRICE_STEPS]
    return next(
        (modulus for modulus in candidates if modulus * num_rows <= _RESIDUE_CELLS), 1
    )


def _update_residue_bounds(
    bounds: np.ndarray, amount: int, num_orders: int
) -> np.ndarray:
    """Return the minimum and maximum reachable sum per residue class after adding a debt."""
    min_sums, max_sums = bounds
    for _ in range(num_orders):
        shifted_min, shifted_max = np.roll(
            [min_sums, max_sums], amount % len(min_sums), axis=1
        )
        min_sums = np.minimum(min_sums, shifted_min + amount)
        max_sums = np.maximum(
            max_sums,
            np.where(shifted_max < 0, -1, np.minimum(shifted_max + amount, _INFINITY)),
        )
    return np.stack([min_sums, max_sums])


class _DepthFirstSearch:
    """Depth-first search over ``pending_debts`` that looks up each remainder in the DP table."""

    def __init__(
        self,
        reachable: np.ndarray,
        ambiguous: np.ndarray,
        table_debts: Debts,
        pending_debts: Debts,
        max_target: int,
    ):
        self._reached = reachable
        self._repeated = ambiguous
        self._debts = sorted(debt for debt in pending_debts if debt[0] <= max_target)
        self._divisor = gcd(*(amount for amount, _ in self._debts)) or 1
        self._modulus = _modulus(self._debts, len(table_debts) + len(self._debts))
        bounds = np.repeat([[_INFINITY], [-1]], self._modulus, axis=1)
        bounds[:, 0] = 0
        for debt in table_debts:
            bounds = _update_residue_bounds(bounds, *debt)
        # Entry i holds the bounds for the DP table combined with the first i pending debts.
        self._bounds = [bounds]
        for debt in self._debts:
            self._bounds.append(_update_residue_bounds(self._bounds[-1], *debt))

    def _slack(self, num_debts: int, remainders: np.ndarray) -> np.ndarray:
        """Return each remainder's distance to its nearest residue class bound; negative if outside."""
        min_sums, max_sums = self._bounds[num_debts][:, remainders % self._modulus]
        return np.minimum(remainders - min_sums, max_sums - remainders)

    def count(self, target: int, steps: float) -> int | None:
        starts, ends = self._reached
        if target < 0 or not ((target - starts) % self._divisor < ends - starts).any():
            return 0
        chunk_size = max(MAX_TABLE_RUNS // (len(self._debts) + 1), 64)
        num_solutions = 0
        stack = [(len(self._debts), np.array([target]), np.array([1]))]
        while stack and num_solutions < MULTIPLE_SOLUTIONS:
            num_debts, remainders, ways = stack.pop()
            if not num_debts:
                num_solutions += int(
                    _count_ways(self._reached, self._repeated, remainders) @ ways
                )
                continue
            if (steps := steps - len(remainders)) < 0:
                return None
            amount, num_orders = self._debts[num_debts - 1]
            num_selected = np.arange(min(num_orders, target // amount) + 1)
            remainders, inverse_indices = np.unique(
                remainders[:, None] - num_selected * amount, return_inverse=True
            )
            ways = np.bincount(
                inverse_indices.ravel(),
                np.outer(ways, 1 + (num_selected % num_orders > 0)).ravel(),
            )
            # Solutions are densest in the middle of a wide residue class, so try the largest slack first.
            slack = self._slack(num_debts - 1, remainders)
            feasible_indices = np.argsort(-slack)[: np.count_nonzero(slack >= 0)]
            for start in reversed(range(0, len(feasible_indices), chunk_size)):
                chunk = feasible_indices[start : start + chunk_size]
                stack.append(
                    (
                        num_debts - 1,
                        remainders[chunk],
                        ways[chunk].clip(max=MULTIPLE_SOLUTIONS),
                    )
                )
        return min(num_solutions, MULTIPLE_SOLUTIONS)
