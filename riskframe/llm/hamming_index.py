"""Links between 64-bit fingerprints within a few differing bits, by a Gray-order hierarchical index.

Fingerprints of one group are sorted by Gray rank, which puts codes that
differ in few bits side by side. Runs of neighbours form nodes, runs of nodes
form upper nodes, and each node keeps the bits that all below it share, less
those that its parent already holds. A search walks down from the root, adds
up the differences in the shared bits and drops a whole node once they exceed
the limit. All searches of a batch walk together as numpy arrays.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
FRONTIER = 1 << 20


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Level:
    """Nodes over consecutive runs of items, none reaching over a group's end.

    ``start`` and ``end`` bound a node's items, ``last`` is the last code below
    it, and ``mask`` marks the bits in which all codes below it agree.
    """

    def __init__(self, all_set: np.ndarray, any_set: np.ndarray, group: np.ndarray, last: np.ndarray):
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = np.arange(len(group)) - np.repeat(first, np.diff(np.r_[first, len(group)]))
        self.start = np.flatnonzero(place % FANOUT == 0)
        self.end = np.r_[self.start[1:], len(group)]
        self.all_set = np.bitwise_and.reduceat(all_set, self.start)
        self.any_set = np.bitwise_or.reduceat(any_set, self.start)
        self.group = group[self.start]
        self.last = last[self.end - 1]
        self.mask = ~(self.all_set ^ self.any_set)


def expand(queries: np.ndarray, spent: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Pair every query with each child from ``start`` up to ``end``."""
    n = end - start
    first = np.repeat(np.cumsum(n) - n, n)
    return np.repeat(queries, n), np.repeat(spent, n), np.repeat(start, n) + np.arange(n.sum()) - first


def search(codes: np.ndarray, levels: list[Level], queries: np.ndarray, nodes: np.ndarray, limit: int):
    """Yield index pairs (query, code) within ``limit`` bits, query before code, walking down from the roots ``nodes``."""
    work = [(len(levels) - 1, queries, np.zeros(len(queries), np.uint8), nodes, np.zeros(len(queries), np.uint64))]
    while work:
        depth, q, spent, node, held = work.pop()
        if len(q) > FRONTIER:
            half = len(q) // 2
            work += [(depth, *(x[part] for x in (q, spent, node, held))) for part in (slice(half), slice(half, None))]
            continue
        level = levels[depth]
        spent = spent + np.bitwise_count((codes[q] ^ level.all_set[node]) & level.mask[node] & ~held)
        near = (spent <= limit) & ((level.last[node] > q))
        q, spent, node = q[near], spent[near], node[near]
        index, spent, child = expand(np.arange(len(q)), spent, level.start[node], level.end[node])
        if depth:
            work.append((depth - 1, q[index], spent, child, level.mask[node][index]))
            continue
        rest = ~level.mask[node][index]
        close = (spent + np.bitwise_count((codes[q[index]] ^ codes[child]) & rest) <= limit) & (child > q[index])
        yield q[index][close], child[close]


def joined(n: int, pairs) -> np.ndarray:
    """For ``n`` items in order, the first item that each is connected to through the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            a, b = root[a], root[b]
            low, high = np.minimum(a, b), np.maximum(a, b)
            apart = low < high
            a, b = low[apart], high[apart]
            np.minimum.at(root, b, a)
            while (root[root] != root).any():
                root = root[root]
    return root


def group_roots(group: np.ndarray, codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the items in the index, and for each place in it the place of its component's first item.

    Items link when they are of one group and differ in ``limit`` bits or fewer.
    """
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    levels = [Level(codes, codes, group, np.arange(len(codes)))]
    while (levels[-1].group[1:] == levels[-1].group[:-1]).any():
        levels.append(Level(levels[-1].all_set, levels[-1].any_set, levels[-1].group, levels[-1].last))
    root = np.searchsorted(levels[-1].group, group)
    return order, joined(len(codes), search(codes, levels, np.arange(len(codes)), root, limit))
