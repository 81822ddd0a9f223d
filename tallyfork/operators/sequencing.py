"""Sort and number the priced lines within each alternate key."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.operators.line_runs import weighted_by_copies
from tallyfork.schemas import PRICED_LINES

# The sort order that finance uses for orders, and for the priced lines within an order.
CHRONOLOGICAL_ORDER = ("order_placed_date", "order_placed_time", "primary_key")
_LINE_ORDER = (*CHRONOLOGICAL_ORDER, "line_pos", "item_price", "item_quantity")
# Columns that size folding needs from the next line.
LOOKAHEAD_COLUMNS = ("product_name", "item_price", "total_item_cost")
_LINE_COLUMNS = (*(name for name in PRICED_LINES if name != "item_index"), "copies")


def sequence_lines(priced_runs: DataFrame) -> DataFrame:
    """Add position, running total and lookahead columns to each run, partitioned by alternate key.

    item_index is the 1-based index of the run's first line, and running_total the cumulative cost through
    its last. first_<column> comes from the key's first order and next_<column> from the following run
    (null where is_last is true). This lets numbering, balancing and size folding share one sort and one
    pass, and Spark prunes any columns that aren't used downstream.
    """
    return priced_runs.selectExpr(*_LINE_COLUMNS).withColumns(_sequence_columns())


@cache
def _sequence_columns() -> dict[str, Column]:
    line_window = Window.partitionBy("primary_key_alt").orderBy(*_LINE_ORDER)
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return {
        "item_index": F.sum("copies").over(running_window) - F.col("copies") + 1,
        "running_total": F.sum(weighted_by_copies("total_item_cost")).over(
            running_window
        ),
        "is_last": F.lead("copies").over(line_window).isNull(),
        **{
            f"first_{name}": F.first(name).over(running_window)
            for name in CHRONOLOGICAL_ORDER
        },
        **{
            f"next_{name}": F.lead(name).over(line_window) for name in LOOKAHEAD_COLUMNS
        },
    }
