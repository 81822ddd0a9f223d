"""Reconcile the item feed against order subtotals and booked orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfork.functions.money import sum_where
from tallyfork.operators.items import (
    SNAPSHOT_KEY,
    count_matching_orders,
    filter_unmatched_items,
)
from tallyfork.schemas import MONEY, ORPHAN_ITEMS, ColumnTypes, conform_to_schema

OK = "OK"
MULTIPLE_ENTRIES = "Multiple Entries"
PRICE_DISCREPANCIES = "Price Discrepancies"

ITEM_TOTALS_COLUMNS: ColumnTypes = {
    "primary_key": "string",
    "order_placed_date": "date",
    "order_placed_time": "string",
    "primary_key_alt": "string",
    "gross_aov": MONEY,
    "total_item_cost": "decimal(38,2)",
    "item_rows": "bigint",
}


def totals_by_snapshot(items: DataFrame) -> DataFrame:
    """Pre-aggregate prepared item rows by order and snapshot, so only the totals need to be joined."""
    return (
        items.filter("order_id IS NOT NULL AND location IS NOT NULL")
        .groupBy(
            "primary_key",
            "order_placed_date",
            *SNAPSHOT_KEY,
            "order_placed_time",
            "gross_aov",
        )
        .agg(
            sum_where("total_item_cost").alias("total_item_cost"),
            F.expr("count(*) AS item_rows"),
        )
    )


def totals_by_order(snapshot_totals: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum each order's item rows from booked snapshots. A row is counted once per matching order."""
    matched = count_matching_orders(snapshot_totals, orders)
    return combine_totals(
        matched.withColumns(
            {
                name: F.expr(f"{name} * matching_orders")
                for name in ("total_item_cost", "item_rows")
            }
        )
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge partial sums into one row per order, keeping the subtotal of its earliest item row."""
    return (
        totals.groupBy("primary_key", "order_placed_date")
        .agg(
            F.expr(
                "min(struct(order_placed_time, primary_key_alt, gross_aov)) AS earliest"
            ),
            F.expr("sum(total_item_cost) AS total_item_cost"),
            F.expr("sum(item_rows) AS item_rows"),
        )
        .selectExpr(
            "primary_key",
            "order_placed_date",
            "earliest.*",
            "total_item_cost",
            "item_rows",
        )
    )


def check_totals(order_totals: DataFrame) -> DataFrame:
    """Add price_difference and aov_check. A total that is a multiple of the subtotal suggests duplicate exports."""
    status = (
        F.when(F.expr("total_item_cost = gross_aov"), OK)
        .when(F.expr("try_mod(total_item_cost, gross_aov) = 0"), MULTIPLE_ENTRIES)
        .otherwise(PRICE_DISCREPANCIES)
    )
    return order_totals.withColumns(
        {"price_difference": F.expr("gross_aov - total_item_cost"), "aov_check": status}
    )


def build_totals_reports(checked_totals: DataFrame) -> dict[str, DataFrame]:
    """Return the two finance reports of orders that failed reconciliation, keyed by report name."""
    report_statuses = {
        "multiple_entries": MULTIPLE_ENTRIES,
        "price_discrepancies": PRICE_DISCREPANCIES,
    }
    return {
        name: checked_totals.filter(F.col("aov_check") == status)
        for name, status in report_statuses.items()
    }


def find_orphan_items(
    items: DataFrame, orders: DataFrame, hot_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct item rows that match no booked snapshot."""
    return filter_unmatched_items(
        conform_to_schema(items, ORPHAN_ITEMS), orders, hot_keys
    ).distinct()
