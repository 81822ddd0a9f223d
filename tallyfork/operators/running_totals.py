"""Distributed running totals for windows that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_running_totals(
    df: DataFrame,
    slice_by: Sequence[str],
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add a cumulative sum for each named measure, from the start of the group through the current row.

    Rows are ordered by `slice_by` and then `order_by`; group and slice columns must not be null. Each
    task sorts one slice at a time. Only the per-slice subtotals are brought into a single partition,
    where they are accumulated into each slice's starting offset.
    """
    slice_keys = [*group_by, *slice_by]
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy(*slice_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*slice_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *slice_keys,
            *(
                F.sum(name).over(offset_window).alias(f"carried_{name}")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets, slice_keys)
        .withColumns(
            {name: F.expr(f"{name} + coalesce(carried_{name}, 0)") for name in measures}
        )
        .drop(*(f"carried_{name}" for name in measures))
    )
