"""Collinear chaining: find sequences of seed matches that occur in the same order in two texts."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import groupby

# Gap penalty per word between consecutive matches, applied in both texts. A match scores its weight (default 1),
# so a unit-weight match improves a chain across a gap of up to 64 words. A longer gap needs more matches after it.
GAP_COST = 1 / 128

_NO_CHAIN = (-math.inf, -1)


class MaxFenwickTree:
    """A Fenwick tree for exclusive prefix maximums, with O(log n) updates and queries."""

    def __init__(self, size: int) -> None:
        self._tree = [_NO_CHAIN] * (size + 1)

    def raise_to(self, index: int, value: tuple[float, int]) -> None:
        index += 1
        while index < len(self._tree) and self._tree[index] < value:
            self._tree[index] = value
            index += index & -index

    def best_below(self, index: int) -> tuple[float, int]:
        best = _NO_CHAIN
        while index:
            best = max(best, self._tree[index])
            index &= index - 1
        return best


def compute_chain_scores(
    matches: Sequence[tuple[int, int]], weights: Sequence[float] = ()
) -> list[tuple[float, int]]:
    """Return (score, predecessor index) of the best chain ending at each of the sorted, distinct (x, y) matches.

    The gap cost is linear, so it decomposes into one term per endpoint. A Fenwick tree keyed by y stores each chain's
    score plus its endpoint term, and a sweep over x finds each match's best predecessor in O(log n).
    """
    ys = sorted({y for _, y in matches})
    tree, scores = MaxFenwickTree(len(ys)), []
    for x, x_matches in groupby(matches, lambda match: match[0]):
        endpoints = [(bisect_left(ys, y), GAP_COST * (x + y)) for _, y in x_matches]
        for rank, cost in endpoints:
            (value, predecessor), weight = tree.best_below(rank), (
                weights[len(scores)] if weights else 1
            )
            scores.append(
                (weight + value - cost, predecessor) if value > cost else (weight, -1)
            )
        for index, (rank, cost) in enumerate(endpoints, len(scores) - len(endpoints)):
            tree.raise_to(rank, (scores[index][0] + cost, index))
    return scores


def find_collinear_chains(
    matches: Sequence[tuple[int, int]], weights: Sequence[float] = ()
) -> list[list[tuple[int, int]]]:
    """Split sorted, distinct matches into chains, best first. Backtracking stops at a match used by a better chain."""
    scores = compute_chain_scores(matches, weights)
    unused = set(range(len(matches)))
    chains = []
    for index in sorted(unused, key=lambda end_index: -scores[end_index][0]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            chains.append(chain[::-1])
    return chains
