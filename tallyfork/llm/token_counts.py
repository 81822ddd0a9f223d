"""Compute exact token counts with a two-tier, map-side lookup.

A broadcast hash table stores the token counts of frequent pre-tokens. Misses fall back to the worker's local
cache and then the tokenizer. Sampling determines which tier serves a lookup, but never affects the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.llm.pretokens import lengths_to_offsets, pretokenize, text_bytes
from tallyfork.llm.runtime import prepare_workers
from tallyfork.llm.tokenizer_files import open_tokenizer

# A key is two 64-bit words: up to 15 bytes of the pre-token itself, and its length.
_KEY_BYTES = 15
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_ENTRIES = 65_536
_SAMPLED_TEXTS = 2000
_SAMPLED_CHARACTERS = 2000


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    output_col: str = "n_tokens",
    table_entries: int = _TABLE_ENTRIES,
    sample_size: int = _SAMPLED_TEXTS,
) -> DataFrame:
    """Add a column with each text's token count, excluding BOS and EOS tokens.

    The lookup table holds the `table_entries` most frequent pre-tokens in excerpts of `sample_size` texts, using
    at most 68 bytes per entry. All rows are preserved, including duplicates. Null and empty texts count as 0, and
    texts are never truncated. Other columns pass through; an existing `output_col` is replaced. Empty input
    returns no rows.
    """
    token_counter = build_token_counter(
        docs, tokenizer_path, text_col, table_entries, sample_size
    )
    return docs.withColumn(output_col, token_counter(F.col(text_col)))


def build_token_counter(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    table_entries: int = _TABLE_ENTRIES,
    sample_size: int = _SAMPLED_TEXTS,
) -> Callable[[Column], Column]:
    """Build the UDF used by `count_tokens`. It is exact for any text, and fastest for texts similar to `docs`."""
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = open_tokenizer(tokenizer_path)
    # Broadcast the tokenizer before its first use, while it holds only the file contents.
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    top_pretokens = _most_frequent_pretokens(
        tokenizer.prepared(_sample_excerpts(docs, text_col, sample_size)), table_entries
    )
    broadcast_table = spark.sparkContext.broadcast(
        TokenCountTable(
            top_pretokens, _lengths(tokenizer.encoder.encode_pretokens(top_pretokens))
        )
    )

    @F.arrow_udf("long")
    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pretokens, offsets = pretokenize(broadcast_tokenizer.value.prepared(texts))
        token_counts = broadcast_table.value.look_up(pretokens)
        miss_indices = np.flatnonzero(token_counts == TokenCountTable.ABSENT)
        token_counts[miss_indices] = _lengths(
            broadcast_tokenizer.value.encoder.encode_pretokens(
                pretokens.take(miss_indices)
            )
        )
        return pa.array(np.diff(lengths_to_offsets(token_counts)[offsets]))

    return count_batch_tokens


class TokenCountTable:
    """Open-addressing hash table of token counts for short, distinct pre-tokens, with a load factor of at most 0.5.

    Slots store the full pre-token, so hash collisions never cause false hits.
    """

    ABSENT = -1

    def __init__(self, pretokens: pa.Array, token_counts: np.ndarray) -> None:
        self._bits = max(2 * len(pretokens) - 1, 1).bit_length()
        self._heads, self._tails = np.zeros((2, 1 << self._bits), np.uint64)
        self._lengths = np.full(1 << self._bits, self.ABSENT, np.int8)
        heads, tails = _pretoken_keys(pretokens)
        for slot, head, tail, token_count in zip(
            self._first_slots(heads, tails).tolist(), heads, tails, token_counts
        ):
            while self._lengths[slot] != self.ABSENT:
                slot = (slot + 1) % len(self._lengths)
            self._heads[slot], self._tails[slot], self._lengths[slot] = (
                head,
                tail,
                token_count,
            )

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or `ABSENT` if it is not in the table."""
        heads, tails = _pretoken_keys(pretokens)
        slots = self._first_slots(heads, tails)
        collisions = np.flatnonzero(self._hold_others(slots, heads, tails))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._lengths)
            collisions = collisions[
                self._hold_others(
                    slots[collisions], heads[collisions], tails[collisions]
                )
            ]
        return self._lengths[slots].astype(np.int64)

    def _first_slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return (
            (heads * _HASH_MULTIPLIER ^ tails) * _HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _hold_others(
        self, slots: np.ndarray, heads: np.ndarray, tails: np.ndarray
    ) -> np.ndarray:
        return (self._lengths[slots] != self.ABSENT) & (
            (self._heads[slots] != heads) | (self._tails[slots] != tails)
        )


def _pretoken_keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each pre-token as two 64-bit words. Oversized pre-tokens get a length that matches no stored key."""
    content, offsets = text_bytes(pretokens)
    padded = np.concatenate([content, np.zeros(16, np.uint8)])
    word_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = offsets[:-1]
    sizes = np.diff(offsets).clip(max=_KEY_BYTES + 1)
    heads = word_view[starts] & _BYTE_MASKS[sizes.clip(max=8)]
    tails = word_view[starts + 8] & _BYTE_MASKS[(sizes - 8).clip(0, 7)]
    return heads, tails | (sizes << 56).view(np.uint64)


def _sample_excerpts(docs: DataFrame, text_col: str, sample_size: int) -> pa.Array:
    sample_df = docs.select(text_col).sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=0
    )
    excerpts = sample_df.select(F.substring(text_col, 1, _SAMPLED_CHARACTERS)).take(
        sample_size
    )
    return pa.array([excerpt for (excerpt,) in excerpts], pa.string())


def _most_frequent_pretokens(texts: pa.Array, limit: int) -> pa.Array:
    pretokens, _ = pretokenize(texts)
    values, counts = (
        pretokens.filter(pc.less_equal(pc.binary_length(pretokens), _KEY_BYTES))
        .value_counts()
        .flatten()
    )
    return values.take(pc.array_sort_indices(counts, order="descending")[:limit])


def _lengths(ids: pa.ListArray) -> np.ndarray:
    return ids.value_lengths().to_numpy()
