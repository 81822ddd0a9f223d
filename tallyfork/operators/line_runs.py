"""Run-length encoding of identical lines.

Each duplicate export of an item row duplicates the basket line it prices, and the number of duplicates
is unbounded. From pricing onwards, a row therefore represents `copies` consecutive identical lines and
holds the line number of the first. Windows and aggregations operate on these runs, so an item row
exported a billion times is still a single row in the task that processes its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.operators.sizing import spread

LINES_PER_SLICE = 10_000


def weighted_by_copies(column: str) -> Column:
    """Return the column multiplied by the run length, for use in sums."""
    return F.col(column) * F.col("copies")


def expand_runs(
    runs: DataFrame,
    *counter_cols: str,
    lines_per_slice: int = LINES_PER_SLICE,
    may_be_long: bool = True,
) -> DataFrame:
    """Explode runs into one row per line, incrementing `counter_cols` by one for each line within a run.

    Short runs are exploded without a shuffle. Long runs are found in a second scan of `runs`, split into slices and
    repartitioned across the cluster. Setting `may_be_long=False` skips that scan without changing the result.
    """
    slices = runs.selectExpr("*", "0L AS slice_start", "copies - 1 AS slice_end")
    if may_be_long:
        is_long = F.col("copies") > lines_per_slice
        long_slices = (
            runs.filter(is_long)
            .withColumn(
                "slice_start",
                F.expr(f"explode(sequence(0L, copies - 1, {lines_per_slice}))"),
            )
            .withColumn(
                "slice_end",
                F.expr(f"least(slice_start + {lines_per_slice}, copies) - 1"),
            )
        )
        slices = slices.filter(~is_long).unionByName(
            spread(long_slices, "primary_key_alt", "slice_start")
        )
    return (
        slices.withColumn("copy_no", F.explode(F.sequence("slice_start", "slice_end")))
        .withColumns({name: F.col(name) + F.col("copy_no") for name in counter_cols})
        .drop("slice_start", "slice_end", "copy_no", "copies")
    )
