"""Helpers for skewed joins, where one key may hold a large share of the rows.

Most jobs pre-aggregate by key before joining. Jobs that return every row can't, and use salting or
adaptive query execution (AQE) skew handling instead. Neither changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_FROM_ROWS = 10_000
_SAMPLE_FRACTION = 0.01
# Any hot key beyond this limit holds under 1% of the rows and is left to AQE.
MAX_HOT_KEYS = 100
# Salts are hash-partitioned, so several per partition are needed to cover nearly all partitions.
_SALTS_PER_PARTITION = 4
_MAX_PARTITIONS = 2**31 - 1


def detect_hot_keys(df: DataFrame, key: Column) -> list:
    """Return the most frequent key values, including null, estimated by sampling to have HOT_FROM_ROWS rows or more."""
    counts = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key.alias("value")).count()
    hot_key_counts = counts.filter(F.col("count") >= HOT_FROM_ROWS * _SAMPLE_FRACTION)
    return [
        row.value for row in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]


def salt_join_inputs(
    skewed: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Add `salt` to both sides as an extra join key that spreads hot and null keys across partitions.

    Duplicate rows differ only in their input partition, so the salt is derived from the partition ID.
    Matching rows in `lookup` are replicated once per salt; other rows are not replicated.
    """
    num_partitions = int(skewed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(
        F.col(key).isin(*hot_keys) | F.col(key).isNull(),
        num_partitions * _SALTS_PER_PARTITION,
    ).otherwise(1)
    return (
        skewed.withColumn("salt", F.spark_partition_id() % num_salts),
        lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def prepare_for_skew_join(grouped: DataFrame) -> DataFrame:
    """Make a DataFrame that is grouped by its join key eligible for AQE skew join optimization.

    AQE splits a key across tasks only if both sides come directly from the join's own shuffle,
    which Spark skips for a side already partitioned by the key. This coalesce merges no
    partitions; it only discards the known output partitioning.
    """
    return grouped.coalesce(_MAX_PARTITIONS)
