"""Membership tests against a key set that may be too large to broadcast.

A Bloom filter of the keys is broadcast instead. It has no false negatives and few false positives, so only
candidate matches need to be shuffled. Each key sets four bits within one 64-bit word, and the filter is stored
as a table of non-empty blocks of words: at most 16 MiB of words, and no more blocks than there are keys.
With ten million keys the false positive rate is about 1%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.hot_keys import prepare_for_skew_join
from tallyfork.operators.sizing import BROADCAST_LIMIT_BYTES, stored_bytes

# Each broadcast row takes several times the size of a word in driver memory, so words are packed into blocks.
_FILTER_BLOCKS, _WORDS_PER_BLOCK = 1 << 17, 16
_LISTED_KEY_SALT_BUCKETS = 32


def may_match(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is in `wanted` (null-safe), plus a few false positives, without shuffling `rows`."""
    return _join_bloom_filter(rows, wanted, key, "left_semi")


def cannot_match(rows: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows rejected by the Bloom filter, i.e. the complement of `may_match`."""
    return _join_bloom_filter(rows, wanted, key, "left_anti")


def flag_matching_keys(
    rows: DataFrame, lookup: DataFrame, flag_col: str, keys_repeat: bool
) -> DataFrame:
    """Add `flag_col`: true for rows that match a row of `lookup` on all of its columns, otherwise null.

    A small lookup is broadcast. A large one uses a shuffle join, with null-key rows spread across partitions. If
    `keys_repeat` is set, all rows rejected by the Bloom filter are spread too, and the remaining keys are salted.
    """
    key = lookup.columns
    flagged_keys = lookup.distinct().withColumn(flag_col, F.lit(True))
    if stored_bytes(lookup) <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(flagged_keys), key, "left")
    if keys_repeat:
        # Salt by input partition, since nothing else distinguishes exact duplicates.
        salt_buckets = _LISTED_KEY_SALT_BUCKETS
        salt_source = F.spark_partition_id()
        rows = _join_bloom_filter(rows, lookup, key, "left")
        is_candidate = F.col("_block").isNotNull()
    else:
        salt_buckets = 1
        salt_source = F.hash(*rows.columns)
        is_candidate = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    salted = rows.withColumn(
        "_salt", F.when(is_candidate, salt_source % salt_buckets).otherwise(salt_source)
    )
    flagged_keys = flagged_keys.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    return salted.join(
        prepare_for_skew_join(flagged_keys), [*key, "_salt"], "left"
    ).drop("_salt", "_block", "_words")


def _join_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(key)})"
    block_idx = f"({key_hash} & {_FILTER_BLOCKS - 1})"
    word_idx = f"int(shiftright({key_hash}, 24) & {_WORDS_PER_BLOCK - 1})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(32, 56, 6)
    )
    word_aggs = ", ".join(
        f"bit_or(IF(word = {i}, bits, 0L))" for i in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = (
        wanted.selectExpr(
            *(f"CAST({name} AS {dtypes[name]}) AS {name}" for name in key)
        )
        .selectExpr(
            f"{block_idx} AS _block", f"{word_idx} AS word", f"{bitmask} AS bits"
        )
        .groupBy("_block")
        .agg(F.expr(f"array({word_aggs}) AS _words"))
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(
            f"{block_idx} = _block AND (({bitmask}) & ~get(_words, {word_idx})) = 0"
        ),
        how,
    )
