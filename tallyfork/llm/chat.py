"""Format conversations as training windows that fit a token budget.

A window contains whole turns: the conversation's system turn, a few earlier turns repeated as history, and as many
new turns as fit. The loss mask covers only new assistant turns, so each contributes to the loss exactly once.

Turns are range-partitioned, sorted and split into sections to spread very long conversations across tasks. Window
boundaries depend on all preceding turns, so one pass over the sections' token counts computes the open window at the
start of each section. Sections are then formatted independently, with the same result as a sequential pass.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.llm.batches import map_partition_rows
from tallyfork.llm.chat_template import (
    ASSISTANT,
    END_OF_TURN,
    SYSTEM,
    render_header,
    render_turn,
)
from tallyfork.llm.token_counts import build_token_counter
from tallyfork.sources.scratch import materialize, releasing_shuffles

_TURNS_TYPE = (
    "array<struct<role: string, rendered: string, header_length: int, n_tokens: long>>"
)
_SECTION_SCHEMA = f"conv_id long, section long, is_split boolean, turns {_TURNS_TYPE}"
_CARRY_SCHEMA = f"""
    conv_id long, section long, carry struct<system: {_TURNS_TYPE}, turns: {_TURNS_TYPE}, repeated: int, window: long>,
    is_last boolean
"""
_WINDOW_SCHEMA = """
    conv_id long, window long, text string, n_tokens long, over_budget boolean, repeated_turns int,
    loss_spans array<struct<start: int, end: int>>
"""
_SECTION_CHARACTERS = 1 << 18
# Range partition bounds are collected on the driver, so cap the length of the text prefix they include.
_BOUND_CHARACTERS = 256


class _Turn(NamedTuple):
    role: str
    rendered: str
    header_length: int
    n_tokens: int


class _CarryState(NamedTuple):
    """State between sections: the system turn, if any, and the open window's turns, history count and index."""

    system: list[_Turn]
    turns: list[_Turn]
    repeated: int
    window: int


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    budget: int = 2048,
    history_turns: int = 2,
    section_turns: int = 4096,
) -> DataFrame:
    """Build training windows from `conv_id`, `turn`, `role` and `text`, indexed by `window` per conversation.

    Each window has `text`, `n_tokens`, the number of leading `repeated_turns`, and `loss_spans`: the [`start`, `end`)
    code point offsets of each new assistant text. A conversation's system turn is its first turn, if that has the
    system role. History is dropped as needed to fit a new turn. Turns are never truncated: one that doesn't fit
    alongside the system turn gets its own window, flagged `over_budget`.

    Window boundaries depend only on token counts, not on gaps in turn numbers or on `section_turns`. Unless flagged
    `is_split`, a conversation's windows are contiguous and ordered within one partition, so they can be processed
    without another shuffle.

    Turns are ordered by number (nulls last), then by role and text. A null role or text is treated as empty, and
    duplicate rows count as separate turns. Rows with a null `conv_id` are dropped, other columns are ignored, and
    empty input gives empty output.
    """
    if history_turns < 0 or section_turns < 1:
        raise ValueError("The history can't be negative, and a section needs a turn.")
    builder = _WindowBuilder(budget, history_turns, section_turns)
    with releasing_shuffles(turns.sparkSession):
        raw_sections = map_partition_rows(
            _sort_turns(turns, tokenizer_path), builder.cut_sections, _SECTION_SCHEMA
        )
        sections = materialize(raw_sections, "chat-sections")
    split_sections = sections.filter("is_split").drop("is_split")
    summaries = map_partition_rows(
        split_sections,
        builder.outline,
        f"conv_id long, section long, tokens array<long>, head {_TURNS_TYPE}, tail {_TURNS_TYPE}",
    )
    sorted_summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    # Force a sort-merge join. Broadcasting the sections would format each conversation entirely in the task
    # that computed its carry states.
    carry_states = map_partition_rows(
        sorted_summaries, builder.hand_over, _CARRY_SCHEMA
    ).hint("merge")
    split_with_carry = split_sections.join(carry_states, ["conv_id", "section"])
    unsplit_sections = sections.filter("NOT is_split").select(
        "conv_id", "section", "turns"
    )
    unsplit_windows, split_windows = (
        map_partition_rows(df, builder.format, _WINDOW_SCHEMA)
        for df in (unsplit_sections, split_with_carry)
    )
    return unsplit_windows.withColumn("is_split", F.lit(False)).union(
        split_windows.withColumn("is_split", F.lit(True))
    )


def _sort_turns(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Sort and render turns and count their tokens. `origin` salts short turns so duplicates can span partitions."""
    valid_turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
        f"IF(length(text) >= {_BOUND_CHARACTERS}, 0, monotonically_increasing_id()) AS origin",
    )
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role"]
    rendered = render_turn(F.col("role"), F.col("text"))
    count_tokens = build_token_counter(
        valid_turns.select(rendered.alias("text")), tokenizer_path
    )
    return (
        valid_turns.repartitionByRange(
            *sort_keys, F.substring("text", 1, _BOUND_CHARACTERS), "origin"
        )
        .sortWithinPartitions(*sort_keys, "text")
        .select(
            "conv_id",
            "role",
            rendered.alias("rendered"),
            F.length(render_header(F.col("role"))).alias("header_length"),
        )
        .withColumn("n_tokens", count_tokens(F.col("rendered")))
    )


@dataclass(frozen=True)
class _WindowBuilder:
    budget: int
    history_turns: int
    section_turns: int

    def cut_sections(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield sections, flagged as split unless both neighbours in this partition belong to other conversations."""
        previous = None
        for index, (current, following) in enumerate(
            pairwise(chain(self._bounded(rows), [None]))
        ):
            is_split = any(
                neighbour is None or neighbour[0] == current[0]
                for neighbour in (previous, following)
            )
            yield current[
                0
            ], TaskContext.get().partitionId() << 32 | index, is_split, current[1]
            previous = current

    def outline(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Summarise each section: token counts, any leading system turn, and trailing turns that may carry over."""
        for conv_id, section, records in rows:
            turns = _deserialize_turns(records)
            token_counts = [turn.n_tokens for turn in turns]
            tail_length = max(
                bisect_right([*accumulate(reversed(token_counts))], self.budget), 1
            )
            yield conv_id, section, token_counts, turns[
                : turns[0].role == SYSTEM
            ], turns[-tail_length:]

    def hand_over(self, summaries: Iterator[tuple]) -> Iterator[tuple]:
        for _, sections in groupby(summaries, itemgetter(0)):
            carry = None
            for (conv_id, section, token_counts, head, tail), next_section in pairwise(
                chain(sections, [None])
            ):
                yield conv_id, section, carry, next_section is None
                turns = [_Turn("", "", 0, count) for count in token_counts]
                turns[: len(head)], turns[-len(tail) :] = _deserialize_turns(
                    head
                ), _deserialize_turns(tail)
                _, carry = self._advance(carry, turns)

    def format(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, _, records, *carry_fields in rows:
            carry, is_last = carry_fields or (None, True)
            if carry:
                carry = _CarryState(
                    _deserialize_turns(carry["system"]),
                    _deserialize_turns(carry["turns"]),
                    carry["repeated"],
                    carry["window"],
                )
            windows, _ = self._advance(carry, _deserialize_turns(records))
            for index, repeated, new in windows if is_last else windows[:-1]:
                text = "".join(turn.rendered for turn in repeated + new)
                n_tokens = sum(turn.n_tokens for turn in repeated + new)
                yield conv_id, index, text, n_tokens, n_tokens > self.budget, len(
                    repeated
                ), _loss_spans(repeated, new)

    def _bounded(self, rows: Iterator[tuple]) -> Iterator[tuple[int, list[tuple]]]:
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            section, n_chars = [], 0
            for turn in (_Turn(*row[1:]) for row in conv_rows):
                if len(section) == self.section_turns or n_chars >= _SECTION_CHARACTERS:
                    yield conv_id, section
                    section, n_chars = [], 0
                section.append(turn)
                n_chars += len(turn.rendered)
            yield conv_id, section

    def _advance(
        self, carry: _CarryState | None, section: list[_Turn]
    ) -> tuple[list[tuple], _CarryState]:
        """Return a section's windows as (index, repeated turns, new turns), and the last one as the carry state."""
        if carry is None:
            has_system = section[0].role == SYSTEM
            carry, section = (
                _CarryState(section[:has_system], [], 0, 0),
                section[has_system:],
            )
        system = carry.system
        turns = carry.turns + section
        capacity = self.budget - sum(turn.n_tokens for turn in system)
        spans = [
            *self._spans([turn.n_tokens for turn in turns], carry.repeated, capacity)
        ] or [(0, 0, 0)]
        windows = [
            (
                (index, system + turns[start:new_start], turns[new_start:stop])
                if index
                else (0, [], system + turns[:stop])
            )
            for index, (start, new_start, stop) in enumerate(spans, carry.window)
        ]
        start, new_start, _ = spans[-1]
        return windows, _CarryState(
            system, turns[start:], new_start - start, windows[-1][0]
        )

    def _spans(
        self, token_counts: list[int], new_start: int, capacity: int
    ) -> Iterator[tuple[int, int, int]]:
        """Binary-search the prefix sums for the longest history that fits with a new turn, then for the window end."""
        prefix_sums = [*accumulate(token_counts, initial=0)]
        while new_start < len(token_counts):
            start = bisect_left(
                prefix_sums,
                prefix_sums[new_start + 1] - capacity,
                max(new_start - self.history_turns, 0),
                new_start,
            )
            stop = max(
                bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1,
                new_start + 1,
            )
            yield start, new_start, stop
            new_start = stop


def _deserialize_turns(records: Iterable[dict]) -> list[_Turn]:
    return [_Turn(**record) for record in records]


def _loss_spans(repeated: list[_Turn], new: list[_Turn]) -> list[tuple[int, int]]:
    starts = accumulate(
        (len(turn.rendered) for turn in new),
        initial=sum(len(turn.rendered) for turn in repeated),
    )
    return [
        (start + turn.header_length, start + len(turn.rendered) - len(END_OF_TURN))
        for start, turn in zip(starts, new)
        if turn.role == ASSISTANT
    ]
