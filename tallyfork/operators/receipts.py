"""Orders keyed by point-of-sale receipt ID, for reports that don't depend on the accounting keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_snapshots_by_receipt(
    order_feed: DataFrame,
    required_cols: Sequence[str],
    optional_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge snapshots into one row per receipt_id, dropping receipts with a null in any required column.

    Snapshots of an order populate different fields, so each column takes its maximum non-null value.
    """
    return (
        order_feed.filter("receipt_id IS NOT NULL")
        .groupBy("receipt_id")
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in (*required_cols, *optional_cols)
            )
        )
        .dropna(subset=list(required_cols))
    )
