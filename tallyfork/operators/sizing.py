"""Broadcast and repartitioning helpers. Small-table optimizations are guarded by a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.hot_keys import prepare_for_skew_join

MEBIBYTE = 1024 * 1024
BROADCAST_LIMIT_BYTES = 8 * MEBIBYTE
# On-disk size below which a table has only one or two input splits, and the minimum size that justifies a task.
_FEW_SPLITS_BYTES = 16 * MEBIBYTE
_BYTES_PER_TASK = MEBIBYTE // 8
# Feed rows expand to about 100x their on-disk size in the task that unpacks, prices, sorts and aggregates them.
_BYTES_PER_BOOKING_TASK = 8 * MEBIBYTE
_MAX_BOOKING_TASKS = 100_000
# Results expand to 10-20x their on-disk size in the task that sorts them.
_BYTES_PER_SORT_TASK = 8 * MEBIBYTE
_MAX_SORT_TASKS = 100_000
_UNKNOWN_SIZE_THRESHOLD_BYTES = 1 << 56


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source files. Spark reports an unknown size as a very large value."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the source data is small enough that the cost of an extra shuffle is negligible."""
    return stored_bytes(rows) < _FEW_SPLITS_BYTES


def estimate_booking_tasks(*feeds: DataFrame) -> int | None:
    """Estimate the task count that keeps the input size per task constant as the feeds grow.

    Return None to defer to Spark if the count doesn't exceed the number of cores, or the size is unknown.
    """
    size_bytes = sum(map(stored_bytes, feeds))
    num_tasks = min(size_bytes // _BYTES_PER_BOOKING_TASK + 1, _MAX_BOOKING_TASKS)
    num_cores = feeds[0].sparkSession.sparkContext.defaultParallelism
    return (
        num_tasks
        if num_tasks > num_cores and size_bytes < _UNKNOWN_SIZE_THRESHOLD_BYTES
        else None
    )


def estimate_sort_tasks(rows: DataFrame) -> int | None:
    """Estimate the task count that lets each partition be sorted in memory as the table grows.

    Return None to defer to Spark if the session's shuffle partitions are sufficient, or the size is unknown.
    """
    size_bytes = stored_bytes(rows)
    num_tasks = min(size_bytes // _BYTES_PER_SORT_TASK + 1, _MAX_SORT_TASKS)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if num_tasks > shuffle_partitions and size_bytes < _UNKNOWN_SIZE_THRESHOLD_BYTES
        else None
    )


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the lookup's source files fit within `limit_bytes`.

    A larger lookup falls back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return (
        F.broadcast(lookup)
        if stored_bytes(lookup) <= limit_bytes
        else prepare_for_skew_join(lookup)
    )


def prevent_large_broadcast(keys_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark doesn't broadcast a key table unless it is very small.

    Spark decides based on the compressed size, but the hash table built on the driver is many times larger.
    """
    estimated_bytes = int(
        keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return keys_df if estimated_bytes <= MEBIBYTE else keys_df.hint("merge")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table that has too few input splits to use all cores. Larger tables aren't shuffled."""
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = stored_bytes(rows)
    num_tasks = min(num_cores, size_bytes // _BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < _FEW_SPLITS_BYTES
        else rows
    )


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across all cores ahead of a step that multiplies rows, regardless of the current data size."""
    spark = rows.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_tasks, *partition_cols)
