"""Find mutual best matches between bookings and orders for one amount range, within a single task.

If a booking and an order are each other's best match, greedy matching pairs them regardless of the
other items (Preis, "Linear time 1/2-approximation algorithm for maximum weighted matching in general
graphs", 1999). These pairs are found by following best matches until two point at each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

# Sentinel for the nearest items outside the range. Their match status is unknown; they win all ties.
OUTSIDE = -1


class Lot(NamedTuple):
    """Interchangeable items with consecutive ids starting at ``item``; lower ids take priority."""

    is_order: bool
    month: int
    cents: int
    item: int
    size: int


class _LotQueue:
    """Queue of unmatched lots for one side, month and amount."""

    __slots__ = ("cents", "lane", "lots", "place", "waits")

    def __init__(self, lane: _Lane, place: int, cents: int, lots: Iterable[Lot]):
        self.lane = lane
        self.place = place
        self.cents = cents
        self.lots = [(lot.item, lot.size) for lot in lots][::-1]
        self.waits = self.lots[-1][0] == OUTSIDE

    def best_choice(self, reach: int) -> _LotQueue | None:
        candidates = (
            queue for lane in self.lane.partners for queue in lane.around(self.cents)
        )
        best = min(
            candidates,
            key=lambda q: (abs(q.cents - self.cents), q.lots[-1]),
            default=None,
        )
        return best if best and abs(best.cents - self.cents) <= reach else None

    def take(self, count: int) -> int:
        """Remove ``count`` items from the head lot and return the first removed item's id."""
        item_id, size = self.lots.pop()
        if count < size:
            self.lots.append((item_id + count, size - count))
        elif not self.lots:
            self.close()
        return item_id

    def close(self) -> None:
        self.lots = []
        self.lane.lower[self.place] -= 1
        self.lane.higher[self.place] += 1


class _Lane:
    """Queues for one side and month, sorted by amount, with skip pointers over closed queues."""

    def __init__(self, lots: Iterable[Lot]):
        by_amount = enumerate(groupby(lots, attrgetter("cents")), 1)
        self.queues = [
            _LotQueue(self, position, cents, group)
            for position, (cents, group) in by_amount
        ]
        self.partners: list[_Lane] = []
        self.lower, self.higher = (list(range(len(self.queues) + 2)) for _ in range(2))
        self._amounts = [queue.cents for queue in self.queues]

    def around(self, cents: int) -> Iterator[_LotQueue]:
        """Yield the nearest open queue below ``cents`` and the nearest at or above it."""
        insertion_point = bisect_left(self._amounts, cents)
        for pointers, position in (
            (self.lower, insertion_point),
            (self.higher, insertion_point + 1),
        ):
            while pointers[position] != position:
                pointers[position] = pointers[pointers[position]]
                position = pointers[position]
            if 0 < position <= len(self.queues):
                yield self.queues[position - 1]


def pair_lots(lots: Iterable[Lot], reach: int) -> Iterator[tuple[int, int | None, int]]:
    """Match sorted lots, yielding (item, partner, size) for each run of ``size`` consecutive pairs.

    Items whose chain of best matches leads to ``OUTSIDE`` are deferred and yielded as
    (item, None, size). Items with no possible match within ``reach`` cents are dropped.
    """
    lanes = {
        key: _Lane(group)
        for key, group in groupby(lots, attrgetter("is_order", "month"))
    }
    for (is_order, month), lane in lanes.items():
        partner_keys = [
            (not is_order, partner_month)
            for partner_month in (month, month + 1 if is_order else month - 1)
        ]
        lane.partners = [lanes[key] for key in partner_keys if key in lanes]

    chain: list[_LotQueue] = []
    for start in (queue for lane in lanes.values() for queue in lane.queues):
        while start.lots and not start.waits:
            current = chain.pop() if chain else start
            best = current.best_choice(reach)
            if best is None:
                current.close()
            elif best.waits:
                current.waits = True
            elif chain and best is chain[-1]:
                chain.pop()
                size = min(current.lots[-1][1], best.lots[-1][1])
                yield current.take(size), best.take(size), size
            else:
                chain += current, best
        yield from (
            (item_id, None, size) for item_id, size in start.lots if item_id != OUTSIDE
        )
