"""Prepare the item price feed and match it to booked orders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.functions import keys, labels
from tallyfork.functions.money import cents_to_units, round_to_cents
from tallyfork.operators.hot_keys import salt_join_inputs
from tallyfork.operators.joins import join_null_safe
from tallyfork.operators.key_filters import flag_matching_keys
from tallyfork.rules import DEFAULT_RULES, Rules

# Item rows belong to the order snapshot that they were exported with.
SNAPSHOT_KEY = ("primary_key_alt", "order_status")


def prepare_items(
    standardized_items: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive a valid code, a price in currency units, a line total and an item key for standardized item rows."""
    line_total = round_to_cents(F.expr("item_price * item_quantity"))
    return add_item_keys(
        standardized_items.withColumns(_item_value_columns(rules)).withColumn(
            "total_item_cost", line_total
        ),
        rules,
    )


def add_item_keys(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add product_ref and primary_key_item to item rows or basket lines."""
    return df.withColumns(_item_key_columns(rules))


def add_products(item_feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the final product_plu and product_name to raw item rows, for jobs that need no order keys."""
    return item_feed.withColumns(
        {
            "product_plu": labels.code_or_missing_marker(
                labels.product_codes(F.col("product_plus")), rules
            ),
            "product_name": labels.standardize_terms(
                labels.product_names(F.col("product_names"), rules), rules
            ),
        }
    )


def join_on_snapshot(
    items: DataFrame,
    orders: DataFrame,
    how: str = "inner",
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Join on the alternate key and order status. The status comparison is null-safe.

    Alternate keys in `hot_keys` are salted to spread their item rows across tasks.
    """
    if not hot_keys:
        return join_null_safe(items, orders, ["primary_key_alt"], ["order_status"], how)
    items, orders = salt_join_inputs(items, orders, "primary_key_alt", hot_keys)
    return join_null_safe(
        items, orders, ["primary_key_alt", "salt"], ["order_status"], how
    ).drop("salt")


def match_items_to_orders(
    items: DataFrame,
    orders: DataFrame,
    hot_keys: Sequence[str] = (),
    *extra_columns: str,
) -> DataFrame:
    """Return one row per item row and matching booked order, with its matched_primary_key and `extra_columns`."""
    booked_orders = orders.selectExpr(
        *SNAPSHOT_KEY, "primary_key AS matched_primary_key", *extra_columns
    )
    return join_on_snapshot(items, booked_orders, "inner", hot_keys)


def count_matching_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each item row that matches a booked order once, with the match count in matching_orders."""
    return join_on_snapshot(
        items, orders.groupBy(*SNAPSHOT_KEY).agg(F.expr("count(*) AS matching_orders"))
    )


def filter_unmatched_items(
    items: DataFrame, orders: DataFrame, hot_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the item rows that match no booked order."""
    return join_on_snapshot(items, orders.select(*SNAPSHOT_KEY), "left_anti", hot_keys)


def drop_excluded_items(items: DataFrame, item_exclusions: DataFrame) -> DataFrame:
    """Drop item rows that match an exclusion rule on order ID, location and time of day, regardless of date."""
    return (
        flag_excluded_items(items, item_exclusions)
        .filter("is_named IS NULL")
        .drop("is_named")
    )


def flag_excluded_items(items: DataFrame, item_exclusions: DataFrame) -> DataFrame:
    """Add is_named: true for the rows that `drop_excluded_items` removes, otherwise null."""
    exclusion_keys = item_exclusions.selectExpr(
        "order_id", "location_name AS location", "order_placed_time"
    )
    return flag_matching_keys(items, exclusion_keys, "is_named", keys_repeat=True)


@cache
def _item_value_columns(rules: Rules) -> dict[str, Column]:
    return {
        "product_plu": labels.code_or_missing_marker(F.col("product_plu"), rules),
        "product_name": labels.standardize_terms(F.col("product_name"), rules),
        "item_price": cents_to_units(F.col("item_price")),
    }


@cache
def _item_key_columns(rules: Rules) -> dict[str, Column]:
    product_ref = keys.product_ref(F.col("product_plu"), F.col("product_name"), rules)
    return {
        "product_ref": product_ref,
        "primary_key_item": keys.item_key(F.col("primary_key_alt"), product_ref),
    }
