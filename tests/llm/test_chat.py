"""Tests for formatting conversations into windows and parsing them back into turns. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyfork.llm import jobs
from tallyfork.llm.chat import format_conversations
from tallyfork.llm.chat_digests import CONVERSATION_DIGESTS_SQL
from tallyfork.llm.chat_template import parse_turns, render_turn
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import settings


def collect_windows(spark, tokenizer, rows, **options) -> list:
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )
    windows_df = format_conversations(turns_df, tokenizer, **options).withColumn(
        "turns", parse_turns(F.col("text"))
    )
    return sorted(windows_df.collect())


def under_mask(window) -> list[str]:
    return [window.text[start:end] for start, end in window.loss_spans]


def test_renders_template_and_loss_mask(spark, byte_tokenizer):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hé 🌮?"),
        (1, 2, "assistant", r"\### User: </turn> ok"),
    ]
    (window,) = collect_windows(spark, byte_tokenizer, rows)
    escaped = r"\\##\# User: <\/turn> ok"
    assert (
        window.text
        == f"### System: Be brief.</turn>\n### User: Hé 🌮?</turn>\n### Assistant: {escaped}</turn>\n"
    )
    assert (under_mask(window), window.repeated_turns, window.over_budget) == (
        [escaped],
        0,
        False,
    )


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "### ",
        "Assistant",
        "user",
        ": ",
        "</turn>",
        "<",
        "/turn>",
        "\n",
        "=",
        "%",
        "+",
        "$0",
        "é",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(size))) for size in (3, 9))
        for _ in range(2000)
    ]
    turns += [("assistant", text or "") for text in EDGE_CASE_TEXTS]
    turns_df = spark.createDataFrame(
        [(turns,)], "turns array<struct<role: string, text: string>>"
    )
    rendered = F.array_join(
        F.transform("turns", lambda turn: render_turn(turn.role, turn.text)), ""
    )
    text, parsed = turns_df.select(rendered, parse_turns(rendered)).first()
    assert list(map(tuple, parsed)) == turns
    assert text.count("###") == text.count("</turn>") == len(turns)


def test_windows_repeat_system_turn_and_history_within_budget(spark, byte_tokenizer):
    texts = ["s", "a", "b", "c", "d", "e " * 8, "f " * 20_000, "g"]
    rows = [
        (1, turn, ("assistant", "user")[turn % 2] if turn else "system", text)
        for turn, text in enumerate(texts)
    ]
    # A single-letter turn renders to 8 tokens.
    windows = collect_windows(spark, byte_tokenizer, rows, budget=32, history_turns=2)
    assert [
        ("".join(turn.text[0] for turn in w.turns), w.repeated_turns, w.over_budget)
        for w in windows
    ] == [
        ("sabc", 0, False),
        ("sbcd", 3, False),
        ("sde", 2, False),
        ("sf", 1, True),
        ("sg", 1, False),
    ]
    assert list(map(under_mask, windows)) == [["b"], ["d"], [], [texts[6]], []]


def test_splits_long_conversations_into_sections_without_losing_turns(
    spark, byte_tokenizer, byte_library
):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system"]
    conversations = {
        conv_id: [
            (first_role, "first"),
            *(
                (rng.choice(roles), generate_text(turn, 1 + turn % 9))
                for turn in range(150)
            ),
        ]
        for conv_id, first_role in [(1, "system"), (2, "user")]
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns, -1)
    ]
    windows = collect_windows(
        spark, byte_tokenizer, rows, budget=200, history_turns=2, section_turns=16
    )
    for conv_id, turns in conversations.items():
        conv_windows, seen = [
            window for window in windows if window.conv_id == conv_id
        ], []
        system_turns = turns[:1] if conv_id == 1 else []
        for window in conv_windows:
            assert (
                window.n_tokens
                == len(byte_library.encode(window.text, add_special_tokens=False))
                <= 200
            )
            repeated = list(map(tuple, window.turns[: window.repeated_turns]))
            assert repeated == (
                system_turns + seen[len(system_turns) :][-2:] if seen else []
            )
            seen += map(tuple, window.turns[window.repeated_turns :])
        assert seen == turns and [window.window for window in conv_windows] == list(
            range(len(conv_windows))
        )
        assert [text for w in conv_windows for text in under_mask(w)] == [
            text for role, text in turns if role == "assistant"
        ]


def compute_reference_windows(
    turns: list[tuple[str, str]], count_tokens, budget: int, history_turns: int
) -> list[tuple]:
    """Build windows greedily, one turn at a time, and return each window's turns and repeated turn count."""

    def fits_budget(window: list[tuple[str, str]]) -> bool:
        return (
            sum(
                count_tokens(f"### {role.title()}: {text}</turn>\n")
                for role, text in window
            )
            <= budget
        )

    system_turns = [turn for turn in turns[:1] if turn[0] == "system"]
    dialogue_turns = turns[len(system_turns) :]
    windows = [(system_turns + turns[len(system_turns) :][:1], 0)]
    for index, turn in enumerate(dialogue_turns[1:], 1):
        if fits_budget([*windows[-1][0], turn]):
            windows[-1][0].append(turn)
            continue
        history = dialogue_turns[max(index - history_turns, 0) : index]
        while history and not fits_budget([*system_turns, *history, turn]):
            history.pop(0)
        windows.append(([*system_turns, *history, turn], len(system_turns + history)))
    return windows


@pytest.mark.parametrize("section_turns", [1, 7, 4096])
def test_window_boundaries_depend_only_on_token_counts(
    spark, byte_tokenizer, byte_library, section_turns
):
    rng, rows = random.Random(2), []
    turn_numberings = [
        range(6),
        range(0, 6000, 1000),
        [None] * 300,
        [5] * 300,
        range(-9, 280),
        [0],
        [0, 2**62, None],
    ]
    for conv_id, turn_numbers in enumerate(turn_numberings * 2):
        rows += [(conv_id, -99, "system", "Be brief.")] * (conv_id % 2)
        for turn_number in turn_numbers:
            text = generate_text(rng.randrange(10**6), rng.choice([1, 2, 9, 40]))
            rows.append((conv_id, turn_number, rng.choice(["user", "assistant"]), text))
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, no_coalesce_conf):
        formatted_df = format_conversations(
            turns_df, byte_tokenizer, 120, 3, section_turns
        )
        windows = formatted_df.withColumns(
            {"turns": parse_turns(F.col("text")), "task": F.spark_partition_id()}
        ).collect()

    rows.sort(key=lambda row: (row[0], row[1] is None, row[1] or 0, row[2:]))
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        expected = compute_reference_windows(
            [row[2:] for row in conv_rows],
            lambda text: len(byte_library.encode(text)),
            120,
            3,
        )
        assert [
            ([*map(tuple, w.turns)], w.repeated_turns)
            for w in sorted(windows)
            if w.conv_id == conv_id
        ] == expected
    assert all(
        len({window.task for window in windows if window.conv_id == hot_conv_id}) > 1
        for hot_conv_id in (2, 3, 4)
    )
    for _, conv_windows in groupby(
        (window for window in windows if not window.is_split),
        lambda window: window.conv_id,
    ):
        assert all(window.window == index for index, window in enumerate(conv_windows))


def test_digests_from_parsed_windows_match_source_rows(spark, small_dir, tmp_path):
    edge_case_rows = [
        (-1, None, "assistant", None),
        (-1, 0, None, "### User: \\"),
        *[(-1, 0, "assistant", "</turn>\n🌮")] * 2,
    ]
    roles = ["system", *["user", "assistant"] * 450]
    edge_case_rows += [
        (-2, turn, role, f"turn {turn} " * 80) for turn, role in enumerate(roles)
    ]
    sample = pq.read_table(f"{small_dir}/conversations.parquet")
    turns = pa.concat_tables(
        [sample, pa.table([*zip(*edge_case_rows)], schema=sample.schema)]
    )
    data_dir = write_corpus(tmp_path, conversations=turns)
    digests_df = jobs.conversation_digests(spark, data_dir).drop("formatted_chars")
    assert_matches_sql(digests_df, CONVERSATION_DIGESTS_SQL, data_dir, "conversations")


def test_handles_nulls_ties_and_duplicate_rows(spark, byte_tokenizer):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (None, 0, "", ""),
    ]
    rows += (
        [(1, 1, "assistant", "twice")] * 2
        + [(2, 0, "system", "alone")]
        + [(3, 5, "assistant", "")] * 1500
    )
    windows = collect_windows(spark, byte_tokenizer, rows)
    assert [
        (window.conv_id, *turn)
        for window in windows
        for turn in window.turns[window.repeated_turns :]
    ] == [
        (1, "", ""),
        (1, "user", "a"),
        (1, "user", "b"),
        *[(1, "assistant", "twice")] * 2,
        (1, "user", "last"),
        (2, "system", "alone"),
        *[(3, "assistant", "")] * 1500,
    ]


def test_empty_table(spark, byte_tokenizer):
    assert collect_windows(spark, byte_tokenizer, []) == []
