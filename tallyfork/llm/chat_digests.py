"""Compute conversation digests from training windows to verify that formatting lost or duplicated nothing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.llm.batches import map_partition_rows
from tallyfork.llm.chat_template import parse_turns, unescape

_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
"""

# Computes the same digests from the source turns. Omits formatted_chars, which depends on window boundaries.
CONVERSATION_DIGESTS_SQL = """
    WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
    joined AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS spoken,
               string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned
        FROM turns GROUP BY conv_id)
    SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(learned) AS loss_chars,
           sha256(learned) AS loss_sha256
    FROM joined
"""


def digest_windows(windows: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss text. Expects the unmodified output of `format_conversations`.

    `turns_sha256` covers each turn's role and text, both newline-terminated. `loss_sha256` covers the unescaped text
    in the loss spans. SHA-256 can't be computed in parallel, so one task streams through each conversation, window by
    window. Most conversations are hashed in their existing partition; only split ones are shuffled.
    """
    new_turns = F.filter(
        parse_turns(F.col("text")), lambda _, index: index >= F.col("repeated_turns")
    )
    turn_texts = F.transform(
        new_turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span.start + 1, span.end - span.start)),
    )
    split_windows = (
        windows.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "window")
    )
    ordered_windows = windows.filter("NOT is_split").union(split_windows)
    parsed = ordered_windows.select(
        "conv_id", turn_texts, F.array_join(loss_texts, ""), F.length("text")
    )
    return map_partition_rows(
        parsed.toDF("conv_id", "spoken", "learned", "length"),
        _digest_conversations,
        _DIGEST_SCHEMA,
    )


def _digest_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, windows in groupby(rows, itemgetter(0)):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, turn_texts, loss_text, length in windows:
            turns_digest.update("".join(turn_texts).encode())
            loss_digest.update(loss_text.encode())
            n_turns += len(turn_texts)
            loss_chars += len(loss_text)
            formatted_chars += length
        yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars
