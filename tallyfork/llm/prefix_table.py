"""Linear-time BPE encoding that gives the same result as merging by score, without applying the merges.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's concatenated text gives the same two pieces. Each prefix of a text therefore has exactly one last
piece that is compatible with the last piece of the prefix before it. An Aho-Corasick automaton lists the candidates
ending at each position, the compatibility check selects one, and backtracking recovers the ids. The running time is
linear in the text length (van Antwerpen and Neubeck, 2024).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

# Sentinel for the empty prefix and for prefixes ending in an out-of-vocabulary character. Any piece may follow it.
_NO_PIECE = -1
_NO_MERGE_SCORE = -math.inf
_REMEMBERED_PAIRS = 1_000_000


class _MergeStage(NamedTuple):
    """One step in a piece's merge history: its first and last symbols, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class PrefixEncoder:
    """BPE encoder equivalent to merging adjacent symbols by descending score, with ties going to the leftmost pair.

    `pieces` maps each piece's text to its id and score. Out-of-vocabulary characters fall back to the `byte_ids` of
    their UTF-8 bytes.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ) -> None:
        if not pieces.keys() >= set("".join(pieces)):
            raise ValueError("Each character of a piece must be a piece itself.")
        self._byte_ids = byte_ids
        self._scores = {text: score for text, (_, score) in pieces.items()}
        histories = {id_: self._merge(text) for text, (id_, _) in pieces.items()}
        # Drop unreachable pieces, which are always preempted by other merges.
        self._texts = {
            id_: text
            for text, (id_, _) in pieces.items()
            if histories[id_][-1].first == text
        }
        self._histories = {id_: histories[id_] for id_ in self._texts}
        self._pairs_tested = 0

    def encode(self, text: str) -> list[int]:
        """Return the token ids for `text`."""
        last_pieces, end, ids = self.last_pieces(text), len(text), []
        while end:
            piece_id = last_pieces[end]
            if piece_id == _NO_PIECE:
                ids += [
                    self._byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
                end -= 1
            else:
                ids.append(piece_id)
                end -= len(self._texts[piece_id])
        ids.reverse()
        return ids

    def last_pieces(self, text: str) -> list[int]:
        """Return the id of each prefix's last piece, indexed by prefix length, or -1 where there is none."""
        table = [_NO_PIECE] * (len(text) + 1)
        for pos, (piece_id, lookback, compatibility_cache) in self._automaton.iter(
            text
        ):
            if table[pos + 1] == _NO_PIECE:
                prev_id = table[pos - lookback]
                if (is_compatible := compatibility_cache.get(prev_id)) is None:
                    is_compatible = compatibility_cache[prev_id] = self._test_anew(
                        prev_id, piece_id
                    )
                if is_compatible:
                    table[pos + 1] = piece_id
        return table

    def are_compatible(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in score order, and return False if a merge across their boundary comes first."""
        left_stages = iter(self._histories[left])
        right_stages = iter(self._histories[right])
        left_stage = next(left_stages)
        right_stage = next(right_stages)
        while True:
            boundary_score = self._scores.get(
                left_stage.last + right_stage.first, _NO_MERGE_SCORE
            )
            if (
                boundary_score > left_stage.next_score
                and boundary_score >= right_stage.next_score
            ):
                return False
            if left_stage.next_score == right_stage.next_score == _NO_MERGE_SCORE:
                return True
            if left_stage.next_score >= right_stage.next_score:
                left_stage = next(left_stages)
            else:
                right_stage = next(right_stages)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for id_, text in self._texts.items():
            automaton.add_word(text, (id_, len(text) - 1, {}))
        automaton.make_automaton()
        return automaton

    def _test_anew(self, left: int, right: int) -> bool:
        self._pairs_tested += 1
        if self._pairs_tested % _REMEMBERED_PAIRS == 0:
            for _, _, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()
        return left == _NO_PIECE or self.are_compatible(left, right)

    def _merge(self, text: str) -> list[_MergeStage]:
        symbols, stages = list(text), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            stages.append(
                _MergeStage(
                    symbols[0], symbols[-1], max(scores, default=_NO_MERGE_SCORE)
                )
            )
            if stages[-1].next_score == _NO_MERGE_SCORE:
                return stages
            pos = scores.index(stages[-1].next_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
