"""Word-level seed-and-extend alignment and extraction of matching passages."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, count, pairwise, product
from operator import sub
from typing import NamedTuple

# Penalty per inserted, deleted or substituted word. Each matching word scores 1.
_EDIT_COST = 2
# An extension stops after more than this many consecutive edits. Alignment resumes at the next seed in the chain.
MAX_EDIT_LENGTH = 10
_LOOKAHEAD = 2 * MAX_EDIT_LENGTH
_FLOAT_TOLERANCE = 1e-9


class MatchingBlock(NamedTuple):
    """A contiguous run of words that is identical in the text and the source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """The word range [start, end), its aligned source range, and their identity: matches / (matches + edits)."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


def find_passages_along_chain(
    words: Sequence,
    source: Sequence,
    chain: Sequence[tuple[int, int]],
    min_words: int,
    min_identity: float,
) -> tuple[list[Passage], list[MatchingBlock]]:
    """Align a chain of seeds and return the passages found and the alignment's matching blocks.

    In repetitive text, the alignment can skip a seed that starts a separate passage, so such seeds are realigned
    individually. The alignment also ends at its best score, which trims edited ends that a short passage may need,
    so a local search is run around the remaining blocks.
    """
    blocks = align_chain(words, source, chain)
    passages = list(split_into_passages(blocks, min_words, min_identity))
    for x, y in chain:
        if x + min_words <= len(words) and not any(
            passage.start <= x <= passage.end - min_words for passage in passages
        ):
            if words[x : x + min_words] == source[y : y + min_words]:
                passages += split_into_passages(
                    align_chain(words, source, [(x, y)]), min_words, min_identity
                )
    visited_ranges = [(passage.start, passage.end) for passage in passages]
    for block in sorted(blocks, key=lambda block: -block.length):
        if not any(start <= block.start < end for start, end in visited_ranges):
            passage = find_passage_around_block(
                words, source, block, min_words, min_identity
            )
            passages += [passage] if passage else []
            visited_ranges.append(
                passage[:2]
                if passage
                else (block.start - min_words // 4, block.start + min_words // 4)
            )
    return passages, blocks


def find_passage_around_block(
    words: Sequence,
    source: Sequence,
    block: MatchingBlock,
    min_words: int,
    min_identity: float,
) -> Passage | None:
    """Return the best-scoring passage that extends the block by at most `min_words` on each side, or None."""
    (end, source_end), max_edits = _block_ends(block), math.ceil(
        2 * min_words * (1 - min_identity)
    )
    window_sizes = min_words, min_words + max_edits
    left_context = [
        text[max(pos - size, 0) : pos][::-1]
        for text, pos, size in zip((words, source), block, window_sizes)
    ]
    right_context = [
        text[pos : pos + size]
        for text, pos, size in zip((words, source), (end, source_end), window_sizes)
    ]

    # A word missing from the source context on that side is an edit in any alignment, which prunes most blocks cheaply.
    (left_bounds, left_gain), (right_bounds, right_gain) = (
        _match_surplus_bounds(*side, min_identity)
        for side in (left_context, right_context)
    )
    words_needed = max(min_words - block.length, 0)
    surplus = block.length * (1 - min_identity) + _FLOAT_TOLERANCE
    splits = range(
        max(words_needed - len(right_bounds) + 1, 0),
        min(words_needed + 1, len(left_bounds)),
    )
    if all(
        left_bounds[n] + surplus + right_bounds[words_needed - n] < 0 for n in splits
    ):
        return None

    left_endpoints = _find_alignment_endpoints(
        *left_context, min_identity, surplus + left_gain + right_bounds[0]
    )
    right_endpoints = _find_alignment_endpoints(
        *right_context, min_identity, surplus + right_gain + left_bounds[0]
    )
    candidates = []
    for left, right in product(left_endpoints, right_endpoints):
        matches = left[2] + block.length + right[2]
        edits = left[3] + right[3]
        if (
            left[0] + right[0] >= words_needed
            and (identity := matches / (matches + edits)) >= min_identity
        ):
            offsets = (
                block.start - left[0],
                end + right[0],
                block.source_start - left[1],
                source_end + right[1],
            )
            candidates.append(
                (matches - _EDIT_COST * edits, Passage(*offsets, identity))
            )
    return max(candidates, default=(0, None))[1]


def align_chain(
    words: Sequence, source: Sequence, chain: Sequence[tuple[int, int]]
) -> list[MatchingBlock]:
    """Extend the chain's seeds in both directions and return the matching blocks in order."""
    blocks, end, source_end = [], 0, 0
    for x, y in chain:
        if not (end <= x < len(words) and source_end <= y < len(source)):
            continue
        left_runs = _extend_alignment(
            words, source, x - 1, y - 1, -1, x - end, y - source_end
        )
        right_runs = _extend_alignment(
            words, source, x, y, 1, len(words) - x, len(source) - y
        )
        left_blocks = [
            MatchingBlock(x - i - length, y - j - length, length)
            for i, j, length in reversed(left_runs)
        ]
        for block in left_blocks + [
            MatchingBlock(x + i, y + j, length) for i, j, length in right_runs
        ]:
            if blocks and _block_ends(blocks[-1]) == block[:2]:
                blocks[-1] = blocks[-1]._replace(
                    length=blocks[-1].length + block.length
                )
            else:
                blocks.append(block)
        if blocks:
            end, source_end = _block_ends(blocks[-1])
    return blocks


def split_into_passages(
    blocks: list[MatchingBlock], min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Split the alignment at its widest gaps until each segment meets `min_identity` or is too short to keep."""
    stack = [blocks] if blocks else []
    while stack:
        segment = stack.pop()
        end, source_end = _block_ends(segment[-1])
        if end - segment[0].start < min_words:
            continue
        edits = [
            max(b.start - a.start, b.source_start - a.source_start) - a.length
            for a, b in pairwise(segment)
        ]
        matches = sum(block.length for block in segment)
        identity = matches / (matches + sum(edits))
        if identity >= min_identity:
            yield Passage(
                segment[0].start, end, segment[0].source_start, source_end, identity
            )
        else:
            widest_gap = max(
                range(len(edits)),
                key=lambda gap: (edits[gap], -abs(2 * gap - len(edits))),
            )
            stack += [segment[widest_gap + 1 :], segment[: widest_gap + 1]]


def _block_ends(block: MatchingBlock) -> tuple[int, int]:
    return block.start + block.length, block.source_start + block.length


def _match_surplus_bounds(
    words: Sequence, source: Sequence, min_identity: float
) -> tuple[list[float], float]:
    """Return upper bounds on the match surplus, the number of matches beyond what `min_identity` requires.

    Item n of the list bounds prefixes of at least n words. The second value bounds any contiguous span.
    """
    source_vocab = set(source)
    prefix_sums = [
        *accumulate(
            [(word in source_vocab) - min_identity for word in words], initial=0
        )
    ]
    suffix_max = [*accumulate(prefix_sums[::-1], max)][::-1]
    return suffix_max, max(map(sub, suffix_max, prefix_sums))


def _find_alignment_endpoints(
    words: Sequence, source: Sequence, min_identity: float, surplus: float
) -> list[tuple]:
    """Find the furthest-reaching alignments that end in a match without exhausting the match surplus.

    Each endpoint is a tuple of (words consumed, source words consumed, matches, edits).
    """
    endpoints = [(0, 0, 0, 0)]
    wavefront = {0: (0, 0)}
    edits = 0
    while wavefront:
        prev_wavefront, wavefront = wavefront, {}
        for diagonal, (start, matches) in prev_wavefront.items():
            i = start
            limit = min(len(words), len(source) - diagonal)
            while i < limit and words[i] == source[i + diagonal]:
                i += 1
            if i > start:
                matches += i - start
                endpoints.append((i, i + diagonal, matches, edits))
            if i < limit and surplus + matches >= min_identity * (matches + edits + 1):
                for next_diagonal, next_offset in (
                    (diagonal, i + 1),
                    (diagonal - 1, i + 1),
                    (diagonal + 1, i),
                ):
                    if next_diagonal not in wavefront or wavefront[next_diagonal] < (
                        next_offset,
                        matches,
                    ):
                        wavefront[next_diagonal] = next_offset, matches
        edits += 1
    return endpoints


def _extend_alignment(
    words: Sequence,
    source: Sequence,
    x: int,
    y: int,
    step: int,
    max_len: int,
    max_source_len: int,
) -> list:
    """Return the matching runs of the best alignment starting at (x, y), with offsets relative to that position.

    Uses a wavefront search with X-drop pruning. Each iteration allows one more edit, keeps the furthest-reaching
    path on each diagonal, and prunes paths that score too far below the best.
    """

    def can_improve_score(i: int, j: int) -> bool:
        """Check the lookahead for a shared run longer than `_EDIT_COST`, since only such a run outweighs an edit."""
        ngrams = set(_lookahead_ngrams(words, x + step * i, step, max_len - i))
        return not ngrams.isdisjoint(
            _lookahead_ngrams(source, y + step * j, step, max_source_len - j)
        )

    best_score, best_path = 0, None
    wavefront = {0: (0, 0, None)}
    for edits in count():
        extended = []
        for diagonal, (start, matches, path) in wavefront.items():
            i, limit = start, min(max_len, max_source_len - diagonal)
            while (
                i < limit and words[x + step * i] == source[y + step * (i + diagonal)]
            ):
                i += 1
            if i > start:
                matches = matches + i - start
                path = ((start, start + diagonal, i - start), path)
                if matches - _EDIT_COST * edits > best_score:
                    best_score = matches - _EDIT_COST * edits
                    best_path = path
            if i < limit and (
                matches - _EDIT_COST * edits < best_score
                or can_improve_score(i, i + diagonal)
            ):
                extended.append((diagonal, i, matches, path))

        wavefront = {}
        for diagonal, i, matches, path in extended:
            if matches - _EDIT_COST * edits > best_score - _EDIT_COST * MAX_EDIT_LENGTH:
                for next_diagonal, next_offset in (
                    (diagonal, i + 1),
                    (diagonal - 1, i + 1),
                    (diagonal + 1, i),
                ):
                    if next_diagonal not in wavefront or wavefront[next_diagonal][
                        :2
                    ] < (next_offset, matches):
                        wavefront[next_diagonal] = (next_offset, matches, path)
        if not wavefront:
            break

    runs = []
    while best_path:
        run, best_path = best_path
        runs.append(run)
    return runs[::-1]


def _lookahead_ngrams(
    words: Sequence, start: int, step: int, max_len: int
) -> Iterator[tuple]:
    length = min(max_len, _LOOKAHEAD)
    window = (
        words[start : start + length]
        if step > 0
        else words[start + 1 - length : start + 1]
    )
    return zip(*(window[offset:] for offset in range(_EDIT_COST + 1)))
