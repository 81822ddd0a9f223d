"""Row-level cleaning shared by the order and item feeds. Also supports streaming DataFrames."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.functions import keys, labels
from tallyfork.functions.text import replace_phrases
from tallyfork.functions.times import to_local_time, format_time_of_day
from tallyfork.operators.key_filters import flag_matching_keys
from tallyfork.operators.locations import add_location
from tallyfork.rules import DEFAULT_RULES, Rules

# Maps feed column names to their names in the accounting tables.
COLUMN_RENAMES = {
    "order_type": "delivery_type",
    "payment": "payment_type",
    "delivery_cost": "delivery_fee",
    "discount_total": "promotions_on_items",
    "tip": "rx_tip",
    "sub_total": "gross_aov",
    "item_quantities": "item_quantity",
}
_BOOKING_COLUMNS = (
    "order_id",
    "created_time_utc",
    "pickup_time_utc",
    "location_name",
    "channel",
    "order_status",
    "brands",
    "product_plus",
    "product_names",
    "item_price",
    "driver_tip",
    "is_test_order",
    *COLUMN_RENAMES,
)


def select_booking_columns(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the booking columns and `extra_cols`. Spark can't prune a stream's columns from within a micro-batch."""
    return feed.selectExpr(
        *(name for name in feed.columns if name in (*_BOOKING_COLUMNS, *extra_cols))
    )


def add_order_keys(
    feed: DataFrame, site_lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the site, the local date and time, and both order keys. The original ID is kept as raw_order_id."""
    return (
        add_location(feed, site_lookup, rules)
        .withColumns(_key_component_columns(rules))
        .withColumns(_order_key_columns())
    )


def add_primary_key(
    feed: DataFrame, site_lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like `add_order_keys`, but omits the alternate key, so pickup time and subtotal aren't required."""
    key_components = {
        name: expr
        for name, expr in _key_component_columns(rules).items()
        if name != "local_pickup"
    }
    return (
        add_location(feed, site_lookup, rules)
        .withColumns(key_components)
        .withColumn("primary_key", _order_key_columns()["primary_key"])
    )


def standardize(
    feed: DataFrame, site_lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add order keys and standardized labels to a feed, preserving all rows and other columns."""
    return (
        add_order_keys(feed, site_lookup, rules)
        .withColumns(_standard_label_columns(rules))
        .withColumn("loc_with_brand", F.expr("concat(location, ' - ', brand)"))
        .withColumnsRenamed(COLUMN_RENAMES)
    )


def raw_alternate_key(rules: Rules) -> Column:
    """Build the alternate key from a raw feed row, for jobs that need no other order header fields."""
    local_pickup = to_local_time(F.col("pickup_time_utc"), rules.time_zone)
    return keys.alternate_key(
        keys.order_id(F.col("order_id")), local_pickup, F.col("sub_total")
    )


def is_marked_duplicate(rules: Rules) -> Column:
    """Return a predicate for raw or standardized rows the platform marked as duplicates; false for a null status."""
    return F.expr("lower(replace(order_status, '_', ' '))").eqNullSafe(
        rules.duplicate_status.lower()
    )


def flag_excluded(
    df: DataFrame, exclusions: DataFrame, keys_repeat: bool = True
) -> DataFrame:
    """Add is_excluded: true if the row's primary_key is on the exclusion list, otherwise null.

    The list grows with order volume. Input that is already reduced to a few rows per key needs no salting.
    """
    return flag_matching_keys(
        df, exclusions.select("primary_key"), "is_excluded", keys_repeat
    )


def drop_excluded(
    df: DataFrame, exclusions: DataFrame, keys_repeat: bool = True
) -> DataFrame:
    """Remove the orders on the exclusion list. Rows with a null key are kept.

    This avoids an anti join, which Spark would push down to the scan, computing every row's key a second time.
    """
    return (
        flag_excluded(df, exclusions, keys_repeat)
        .filter("is_excluded IS NULL")
        .drop("is_excluded")
    )


@cache
def _key_component_columns(rules: Rules) -> dict[str, Column]:
    return {
        "raw_order_id": F.col("order_id"),
        "order_id": keys.order_id(F.col("order_id")),
        "order_placed_time": format_time_of_day(F.col("local_placed")),
        "local_pickup": to_local_time(F.col("pickup_time_utc"), rules.time_zone),
    }


@cache
def _order_key_columns() -> dict[str, Column]:
    order_id = F.col("order_id")
    return {
        "primary_key": keys.primary_key(
            order_id, F.col("location"), F.col("order_placed_date")
        ),
        "primary_key_alt": keys.alternate_key(
            order_id, F.col("local_pickup"), F.col("sub_total")
        ),
    }


@cache
def _standard_label_columns(rules: Rules) -> dict[str, Column]:
    brand_source = F.coalesce(labels.first_brand(F.col("brands")), F.col("alias_name"))
    return {
        "brand": labels.brand_label(brand_source, rules),
        "channel": replace_phrases(F.col("channel"), rules.channel_renames),
        "order_status": labels.status_label(F.col("order_status"), rules),
        "product_plu": labels.product_codes(F.col("product_plus")),
        "product_name": labels.product_names(F.col("product_names"), rules),
    }
