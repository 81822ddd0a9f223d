"""Find runs (maximal repetitions) in a word sequence by applying Kruskal's algorithm to its suffix array.

The equivalence classes of adjacent suffixes are merged in decreasing order of longest common prefix (LCP). At an LCP
of h words, a class therefore holds the positions where the same h words start. Two positions that become adjacent
in a class, at a distance d <= h, identify a span of h + d words whose smallest period is d. The span can't be
extended to the right, and is a run if it can't be extended to the left either. Each run is found exactly once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

_POSITIONS_PER_BLOCK = 1024


def find_runs(words: np.ndarray, min_lcp: int) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, period) for each run with length >= 2 * period and length >= period + `min_lcp`.

    `words` holds non-negative integer ids and must end with a unique sentinel.
    """
    positions, predecessors = _suffix_neighbours(words, min_lcp)
    sequence = memoryview(np.ascontiguousarray(words))
    lcps = np.fromiter(
        _lcp_lengths(sequence, positions, predecessors), np.int64, len(positions)
    )
    longest_first = np.argsort(-lcps, kind="stable")[
        : np.count_nonzero(lcps >= min_lcp)
    ]
    union_find = _UnionFind()
    for position, predecessor, lcp in zip(
        *(
            memoryview(column[longest_first])
            for column in (positions, predecessors, lcps)
        )
    ):
        for start, next_start in union_find.unite(position, predecessor):
            if (
                next_start - start <= lcp
                and sequence[start - 1] != sequence[next_start - 1]
            ):
                yield start, next_start - start + lcp, next_start - start


def _suffix_neighbours(
    words: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions in ascending order and their suffix array predecessors, using prefix doubling.

    A suffix's rank is the start index of its tie group. Only tied suffixes are re-sorted, and those distinguished
    within `min_lcp` words are omitted, so ordinary prose needs only a few short rounds.
    """
    ranks = np.zeros(len(words), np.int64)
    tied = np.arange(len(words))
    depth = 1
    tied = _refine_ranks(ranks, tied, words)
    candidates, group_ids = tied, ranks[tied]
    while len(tied):
        tied = _refine_ranks(
            ranks, tied, ranks[tied] * len(words) + ranks[tied + depth]
        )
        depth = 2 * depth
        if depth <= min_lcp:
            candidates, group_ids = tied, ranks[tied]
    sorted_suffixes = candidates[np.argsort(ranks[candidates])]
    pair_indices = np.flatnonzero(group_ids[1:] == group_ids[:-1])
    in_text_order = pair_indices[np.argsort(sorted_suffixes[pair_indices + 1])]
    return sorted_suffixes[in_text_order + 1], sorted_suffixes[in_text_order]


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties by `keys`, updating `ranks` in place. Return the suffixes that are still tied, sorted by rank."""
    order = np.argsort(keys)
    tied, indices = tied[order], np.arange(len(tied))
    old_starts, new_starts = (
        np.diff(column, prepend=-1) != 0 for column in (ranks[tied], keys[order])
    )
    ranks[tied] += np.maximum.accumulate(indices * new_starts) - np.maximum.accumulate(
        indices * old_starts
    )
    return tied[~(new_starts & np.append(new_starts[1:], True))]


def _lcp_lengths(
    words: memoryview, positions: np.ndarray, predecessors: np.ndarray
) -> Iterator[int]:
    """Yield each suffix's LCP with its predecessor. It drops by at most one per text position (Kasai et al., 2001)."""
    match_end = 0
    for position, predecessor in zip(memoryview(positions), memoryview(predecessors)):
        match_end = max(match_end, position)
        shift = predecessor - position
        while words[match_end] == words[match_end + shift]:
            match_end += 1
        yield match_end - position


class _SortedPositionSet:
    """A sorted set of positions, stored in blocks so that an insertion shifts the elements of only one block."""

    __slots__ = ("blocks", "bounds", "size")

    def __init__(self, place: int) -> None:
        self.blocks = [[place]]
        self.bounds = []
        self.size = 1

    def insert(self, place: int) -> tuple[int | None, int | None]:
        """Insert a position and return its predecessor and successor, each None if absent."""
        block_index = bisect_left(self.bounds, place)
        block = self.blocks[block_index]
        offset = bisect_left(block, place)
        predecessor = (
            block[offset - 1]
            if offset
            else self.bounds[block_index - 1] if block_index else None
        )
        successor = block[offset] if offset < len(block) else None
        block.insert(offset, place)
        self.size += 1
        if len(block) == 2 * _POSITIONS_PER_BLOCK:
            self.blocks[block_index : block_index + 1] = (
                block[:_POSITIONS_PER_BLOCK],
                block[_POSITIONS_PER_BLOCK:],
            )
            self.bounds.insert(block_index, block[_POSITIONS_PER_BLOCK - 1])
        return predecessor, successor


class _UnionFind:
    """Union-find by size: the smaller class merges into the larger, so no position moves more than log n times."""

    def __init__(self) -> None:
        self._class_of: dict[int, _SortedPositionSet] = {}

    def unite(self, position_a: int, position_b: int) -> list[tuple[int, int]]:
        """Merge two positions' classes, which must differ. Return the newly adjacent pairs, one position from each."""
        small, large = self._find(position_a), self._find(position_b)
        if small.size > large.size:
            small, large = large, small
        adjacent_pairs, last_inserted = [], None
        for position in (position for block in small.blocks for position in block):
            predecessor, successor = large.insert(position)
            if predecessor is not None and predecessor != last_inserted:
                adjacent_pairs.append((predecessor, position))
            elif predecessor is not None and successor is not None:
                # This position separates the last inserted one from its successor, so drop that pair.
                adjacent_pairs.pop()
            if successor is not None:
                adjacent_pairs.append((position, successor))
            self._class_of[position], last_inserted = large, position
        return adjacent_pairs

    def _find(self, place: int) -> _SortedPositionSet:
        if place not in self._class_of:
            self._class_of[place] = _SortedPositionSet(place)
        return self._class_of[place]
