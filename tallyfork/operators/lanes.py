"""Interval partitioning: assign intervals to the fewest lanes without overlap, e.g. trips to couriers.

The minimum number of lanes equals the peak number of concurrent intervals. With free lanes in a FIFO queue, the first
intervals each open a lane, and then the (n + lanes)-th interval to start reuses the lane of the n-th to end. Two
running counts and an equi-join therefore replace a sequential scan per key, with no pairwise interval comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.hot_keys import prepare_for_skew_join
from tallyfork.operators.running_totals import add_running_totals
from tallyfork.sources.scratch import materialize


def assign_lanes(intervals: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each interval's ID, its 1-based `lane`, the number of `lanes` for its key, and its predecessor.

    Intervals are half-open, [`begins`, `ends`), with numeric bounds and `begins` < `ends`. They are assigned in order
    of start, then ID, and each takes the lane that has been idle longest, unused lanes first. `previous` and
    `free_since` are the ID and end of the preceding interval in the lane; both are null for a lane's first interval.
    IDs must be unique, and IDs and bounds must be non-null. A null key is treated like any other key.

    A key's intervals are range-partitioned across tasks, even if they all start at the same time.
    """
    key = F.struct(F.lit(0), *keys).alias("key")
    events = _number_boundary_events(
        intervals.select(key, F.col(id_col).alias("id"), "begins", "ends")
    )
    peak_concurrency = events.groupBy("key").agg(
        F.max(F.col("begun") - F.col("ended")).alias("lanes")
    )
    queue_position = F.expr("IF(is_start, begun, ended + lanes)").alias("turn")
    paired_events = (
        events.join(prepare_for_skew_join(peak_concurrency), "key")
        .groupBy("key", queue_position, "lanes")
        .agg(
            F.expr("max(IF(is_start, id, NULL)) AS id"),
            F.expr("max(IF(is_start, NULL, id)) AS previous"),
            F.expr("max(IF(is_start, NULL, moment)) AS free_since"),
        )
    )
    assignments = materialize(
        paired_events.filter("id IS NOT NULL").drop("key"), "lane-turns"
    )
    lanes = _propagate_root_lanes(
        assignments.selectExpr(
            "id", "previous AS earlier", "IF(turn <= lanes, turn, NULL) AS lane"
        )
    )
    return assignments.join(lanes, "id").select(
        F.col("id").alias(id_col), "lane", "lanes", "previous", "free_since"
    )


def _number_boundary_events(intervals: DataFrame) -> DataFrame:
    """Return start and end events with inclusive running `begun` and `ended` counts per key. Ties sort ends first."""
    events = intervals.selectExpr(
        "key", "id", "stack(2, begins, true, ends, false) AS (moment, is_start)"
    )
    sort_cols = ["moment", "is_start", "id"]
    partitioned = events.repartitionByRange("key", *sort_cols)
    sliced = materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "edges"
    )
    count_exprs = {
        "begun": F.expr("int(is_start)"),
        "ended": F.expr("int(NOT is_start)"),
    }
    return materialize(
        add_running_totals(sliced, ["slice"], sort_cols, ["key"], **count_exprs),
        "numbered-edges",
    )


def _propagate_root_lanes(pointers: DataFrame) -> DataFrame:
    """Assign each `id` the `lane` of its chain's root by pointer jumping. Each pass doubles the reach of `earlier`."""
    while not pointers.filter("lane IS NULL").isEmpty():
        ancestors = pointers.selectExpr(
            "id AS earlier", "earlier AS further", "lane AS reached"
        )
        advanced = (
            pointers.filter("lane IS NULL")
            .join(ancestors, "earlier")
            .select("id", "further", "reached")
        )
        pointers = materialize(
            pointers.filter("lane IS NOT NULL").union(advanced), "lane-pointers"
        )
    return pointers.drop("earlier")
