"""Hierarchical index for Hamming distance search over fingerprints sorted in Gray code order.

Adjacent fingerprints in Gray order differ in at most one of their leading bits. Each node of a tree
built over that order stores the bits common to all fingerprints in its subtree, excluding those
already stored by its ancestors. A query accumulates its Hamming distance while descending the tree
and prunes a subtree as soon as the threshold is exceeded (Tang, Yu, Aref, Malluhi and Ouzzani,
"Efficient processing of Hamming-distance-based similarity-search queries over MapReduce", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from settlebook.llm.common.arrays import chunks

GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)

_FANOUT = 4
_VISITS_PER_STEP = 1 << 14


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    for shift in GRAY_SHIFTS:
        fingerprints = fingerprints ^ (fingerprints >> shift)
    return fingerprints


def _group_siblings(nodes: np.ndarray) -> np.ndarray:
    """Reshape nodes into rows of siblings, padding the last row with its last node."""
    return np.append(nodes, nodes[-1:].repeat(-len(nodes) % _FANOUT)).reshape(
        -1, _FANOUT
    )


class _Level(NamedTuple):
    """Bit masks and bit patterns of the nodes at one tree depth, with one row per parent."""

    size: int
    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """Search tree over one or more fingerprints. ``comparisons`` counts the nodes visited."""

    def __init__(self, fingerprints: np.ndarray):
        self._leaves = fingerprints[np.argsort(gray_rank(fingerprints))]
        self._levels: list[_Level] = []
        self.comparisons = 0
        and_bits = or_bits = self._leaves
        while (size := len(and_bits)) > 1:
            patterns = _group_siblings(and_bits)
            unions = _group_siblings(or_bits)
            and_bits = np.bitwise_and.reduce(patterns, axis=1)
            or_bits = np.bitwise_or.reduce(unions, axis=1)
            masks = ~(patterns ^ unions) & (and_bits ^ or_bits)[:, None]
            self._levels.insert(0, _Level(size, masks, patterns))
        self._levels.insert(
            0, _Level(1, ~(and_bits ^ or_bits)[:, None], and_bits[:, None])
        )

    def search(self, queries: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
        """Yield batches of pairs within ``max_distance``: queries in row 0, matches in row 1."""
        nodes, distances = np.zeros(len(queries), np.intp), np.zeros(
            len(queries), np.uint8
        )
        stack = [(0, queries, nodes, distances)]
        while stack:
            depth, queries, nodes, distances = stack.pop()
            if depth == len(self._levels):
                yield np.stack([queries, self._leaves[nodes]])
            elif len(queries) > _VISITS_PER_STEP:
                slices = chunks(len(queries), _VISITS_PER_STEP)
                stack += [
                    (depth, queries[part], nodes[part], distances[part])
                    for part in slices
                ]
            elif len(queries):
                size, masks, patterns = self._levels[depth]
                fanout = masks.shape[1]
                diff_bits = patterns.take(nodes, axis=0).ravel() ^ queries.repeat(
                    fanout
                )
                diff_bits &= masks.take(nodes, axis=0).ravel()
                distances = distances.repeat(fanout) + np.bitwise_count(diff_bits)
                self.comparisons += len(distances)
                hits = np.flatnonzero(distances <= max_distance)
                rows = hits // fanout
                children = (nodes[rows] - rows) * fanout + hits
                rows, hits, children = (
                    array[children < size] for array in (rows, hits, children)
                )
                stack.append((depth + 1, queries[rows], children, distances[hits]))


def spanning_links(edges: np.ndarray) -> np.ndarray:
    """Reduce a two-row edge array to the fewest edges that give the same connected components."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(vertices))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([vertices, vertices[roots]])[:, vertices != vertices[roots]]
