"""Deduplicate an order's exported snapshots, keeping the one to be booked."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfork.functions.labels import booked_status, status_rank
from tallyfork.functions.ordering import nulls_last_sort_key
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import CLEAN_ORDERS, UNMAPPED_ORDERS

_RANKING_COLUMNS = (
    "status_rank",
    "order_placed_time",
    "primary_key_alt",
    "order_status",
)
_KEY_COMPONENT_COLUMNS = (
    "primary_key",
    "order_id",
    "location",
    "order_placed_date",
    "gross_aov",
)
# Break ties on every column that can still differ, so the result never depends on input row order.
_TIE_BREAKERS = sorted(
    CLEAN_ORDERS.keys() - {*_RANKING_COLUMNS, *_KEY_COMPONENT_COLUMNS}
)

REGISTRY_COLUMNS = (
    "primary_key",
    "primary_key_alt",
    "location",
    "brand",
    "order_status",
    "gross_aov",
)


def select_best_snapshots(
    snapshots: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: Collection[str] = tuple(CLEAN_ORDERS),
) -> DataFrame:
    """Return the snapshot with the best-ranked status for each primary_key, which isn't necessarily the latest.

    Spark applies the top-1 limit in each task before the shuffle, so each task shuffles at most one
    snapshot per order. The selection can be applied incrementally: choosing among previously selected
    and new snapshots gives the same result as choosing among all of them.
    """
    output_cols = [name for name in columns if name != "primary_key"]
    rank_window = Window.partitionBy("primary_key").orderBy(
        *map(F.asc_nulls_last, _get_comparison_columns(output_cols))
    )
    return (
        rank_snapshots(snapshots, rules)
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .selectExpr("primary_key", *output_cols)
    )


def rank_snapshots(snapshots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep snapshots that have a key, map order_status to its booked status and add status_rank."""
    return snapshots.filter(
        "order_id IS NOT NULL AND location IS NOT NULL"
    ).withColumns(_status_rank_columns(rules))


def best_snapshot_agg(*output_cols: str) -> Column:
    """Aggregate an order's ranked snapshots into a struct containing the best snapshot's `output_cols`.

    This costs more per row than `select_best_snapshots`, but can run in the same pass as other aggregations.
    """
    return F.min(nulls_last_sort_key(_get_comparison_columns(output_cols)))


def find_unmapped_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with no matching location alias, including the spelling that needs to be mapped."""
    return snapshots.filter("order_id IS NOT NULL AND location IS NULL").selectExpr(
        *UNMAPPED_ORDERS
    )


def filter_completed_sales(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows of completed orders that have an order date and aren't flagged as test orders."""
    return orders.filter(is_completed_sale(rules))


def is_completed_sale(rules: Rules) -> Column:
    """Return the predicate used by `filter_completed_sales`."""
    is_dated_non_test = F.expr(
        "order_placed_date IS NOT NULL AND is_test_order IS NOT TRUE"
    )
    return F.col("order_status").isin(*rules.completed_statuses) & is_dated_non_test


def drop_test_orders(orders: DataFrame) -> DataFrame:
    """Remove rows flagged as test orders. Rows with a null flag are kept."""
    return orders.filter("is_test_order IS NOT TRUE")


def _get_comparison_columns(output_cols: Collection[str]) -> list[str]:
    """Return the columns that snapshots are sorted by.

    Tie-breakers after the last output column can't affect the result. Omitting them lets most reports skip the basket.
    """
    num_tie_breakers = max(
        (
            position
            for position, name in enumerate(_TIE_BREAKERS, 1)
            if name in output_cols
        ),
        default=0,
    )
    return list(
        dict.fromkeys(
            [*_RANKING_COLUMNS, *_TIE_BREAKERS[:num_tie_breakers], *output_cols]
        )
    )


@cache
def _status_rank_columns(rules: Rules) -> dict[str, Column]:
    status = F.col("order_status")
    return {
        "order_status": booked_status(status, rules),
        "status_rank": status_rank(status, rules),
        # Make the key non-nullable so that downstream joins don't push their own null filters down to
        # the scan. All consumers of the booked orders can then reuse one scan and one shuffle.
        "primary_key": F.coalesce("primary_key", F.lit("")),
    }
