"""Reports on delivery and preparation overlap, courier scheduling and goodwill refund candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfork.functions.times import epoch_micros, from_epoch_micros, local_date
from tallyfork.operators.dominance import (
    count_dominated,
    compute_skyline,
    compute_skyline_tiers,
)
from tallyfork.operators.intervals import (
    join_overlapping,
    measure_overlap,
    find_high_load_periods,
    subtract_periods,
)
from tallyfork.operators.lanes import assign_lanes
from tallyfork.operators.receipts import merge_snapshots_by_receipt
from tallyfork.parallel import together
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.sources.scratch import materialize
from tallyfork.sources.tables import open_tables

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_SITE_KEY = ["location_id"]
_SKYLINE_MEASURES = ["delivery_cost", "delivery_time_in_minutes", "sub_total"]


def delivery_kitchen_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each delivery and the preparation intervals at its site.

    Preparation ends and delivery starts at pickup. overlap_minutes sums the overlap with each preparation, and
    busy_minutes is the time covered by at least one preparation. No pairwise comparison of orders is needed.
    """
    preparations, deliveries = _load_prep_and_delivery_periods(spark, data_dir)
    return measure_overlap(
        deliveries, preparations, _SITE_KEY, slice_length=_MICROS_PER_HOUR
    ).select(
        "receipt_id",
        "location_id",
        "delivery_minutes",
        F.col("overlapping").alias("overlapping_orders"),
        _micros_to_minutes("shared").alias("overlap_minutes"),
        _micros_to_minutes("cover").alias("busy_minutes"),
    )


def deliveries_during_rushes(
    spark: SparkSession, data_dir: str, least_load: int = 2
) -> DataFrame:
    """List the deliveries that overlap a rush period at their site, with the overlap duration.

    A rush is a period in which the kitchen has least_load or more orders in preparation. Returns one row per
    overlapping rush and delivery pair.
    """
    preparations, deliveries = _load_prep_and_delivery_periods(spark, data_dir)
    rush_periods = materialize(
        find_high_load_periods(
            preparations, _SITE_KEY, least_load, slice_length=_MICROS_PER_HOUR
        ),
        "rushes",
    )
    return join_overlapping(
        rush_periods, deliveries, _SITE_KEY, bin_length=_MICROS_PER_HOUR
    ).select(
        "location_id",
        from_epoch_micros(F.col("left.begins")).alias("rush_start_utc"),
        from_epoch_micros(F.col("left.ends")).alias("rush_end_utc"),
        "right.receipt_id",
        _micros_to_minutes("shared").alias("shared_minutes"),
    )


def idle_kitchen_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals within each delivery when the kitchen was idle, so a cook could have driven.

    An idle interval lasts until a preparation starts or the delivery ends. A delivery's idle minutes plus its
    busy_minutes from delivery_kitchen_overlap equal its total duration.
    """
    preparations, deliveries = _load_prep_and_delivery_periods(spark, data_dir)
    return subtract_periods(
        deliveries, preparations, _SITE_KEY, bin_length=_MICROS_PER_HOUR
    ).select(
        "receipt_id",
        "location_id",
        from_epoch_micros(F.col("begins")).alias("idle_from_utc"),
        from_epoch_micros(F.col("ends")).alias("idle_until_utc"),
        _micros_to_minutes("ends - begins").alias("idle_minutes"),
    )


def courier_rosters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign deliveries to the minimum number of couriers per site and day.

    A round trip takes twice the delivery time, belongs to its local departure date and is assigned to the courier
    who has been idle longest. After a courier's first trip, previous_receipt_id identifies the preceding trip and
    waited_minutes is the gap between the two, which shows where and when couriers are idle.
    """
    _, deliveries = _load_prep_and_delivery_periods(spark, data_dir)
    departure_time = from_epoch_micros(F.col("begins"))
    round_trip_end = F.col("ends") + (F.col("ends") - F.col("begins"))
    trips = deliveries.withColumns(
        {
            "roster_date": local_date(departure_time, rules.time_zone),
            "ends": round_trip_end,
        }
    )
    return trips.join(
        assign_lanes(trips, [*_SITE_KEY, "roster_date"], "receipt_id"), "receipt_id"
    ).select(
        "receipt_id",
        "location_id",
        "roster_date",
        F.col("lane").alias("courier"),
        F.col("lanes").alias("couriers"),
        departure_time.alias("leaves_utc"),
        F.expr("2L * delivery_minutes").alias("trip_minutes"),
        F.col("previous").alias("previous_receipt_id"),
        _micros_to_minutes("begins - free_since").alias("waited_minutes"),
    )


def worst_served_orders(
    spark: SparkSession, data_dir: str, longest_minutes: int = 180
) -> DataFrame:
    """Find each site's skyline (Pareto front) of orders, maximizing delivery fee, delivery time and order value.

    These orders are the first candidates for a goodwill refund. is_chain_wide flags those not dominated by an order
    at any site, and outranked_orders counts the orders each one dominates. Delivery times above longest_minutes are
    excluded as recording errors.
    """
    orders = _load_delivered_orders(spark, data_dir, longest_minutes)
    site_skylines = materialize(
        compute_skyline(orders, _SKYLINE_MEASURES, _SITE_KEY), "site-skylines"
    )
    global_skyline, dominated_counts = together(
        spark,
        lambda: compute_skyline(site_skylines, _SKYLINE_MEASURES),
        lambda: count_dominated(site_skylines, orders, _SKYLINE_MEASURES),
    )
    flagged_skylines = site_skylines.join(
        global_skyline.withColumn("is_chain_wide", F.lit(True)),
        _SKYLINE_MEASURES,
        "left",
    )
    return orders.join(
        flagged_skylines.join(dominated_counts, _SKYLINE_MEASURES, "left"),
        [*_SITE_KEY, *_SKYLINE_MEASURES],
    ).selectExpr(
        *orders.columns,
        "is_chain_wide IS TRUE AS is_chain_wide",
        "zeroifnull(outranked) AS outranked_orders",
    )


def goodwill_refund_tiers(
    spark: SparkSession, data_dir: str, tiers: int = 3, longest_minutes: int = 180
) -> DataFrame:
    """Rank each site's worst-served orders into skyline tiers, to extend refunds beyond worst_served_orders.

    Tier 1 is the site's skyline, and each later tier holds the orders dominated only by earlier tiers. Refunding in
    tier order never skips an order that is worse than a refunded one under every weighting of fee, time and value.
    """
    orders = _load_delivered_orders(spark, data_dir, longest_minutes)
    tiered_orders = orders.join(
        compute_skyline_tiers(orders, _SKYLINE_MEASURES, tiers, _SITE_KEY),
        [*_SITE_KEY, *_SKYLINE_MEASURES],
    )
    return tiered_orders.select(*orders.columns, "tier")


def _load_delivered_orders(
    spark: SparkSession, data_dir: str, longest_minutes: int
) -> DataFrame:
    receipts = merge_snapshots_by_receipt(
        open_tables(spark, data_dir)["order_feed"], [*_SITE_KEY, *_SKYLINE_MEASURES]
    )
    return materialize(
        receipts.filter(F.col("delivery_time_in_minutes").between(1, longest_minutes)),
        "deliveries",
    )


def _load_prep_and_delivery_periods(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the orders' preparation and delivery intervals, with bounds in epoch microseconds."""
    feed = open_tables(spark, data_dir)["order_feed"]
    duration_columns = ["preparation_time_in_minutes", "delivery_time_in_minutes"]
    receipts = merge_snapshots_by_receipt(
        feed, [*_SITE_KEY, "pickup_time_utc"], duration_columns
    )
    orders = materialize(
        receipts.withColumn("pickup", epoch_micros(F.col("pickup_time_utc"))),
        "timed-orders",
    )
    preparations = orders.filter("preparation_time_in_minutes > 0").selectExpr(
        *_SITE_KEY,
        f"pickup - preparation_time_in_minutes * {_MICROS_PER_MINUTE}L AS begins",
        "pickup AS ends",
    )
    deliveries = orders.filter("delivery_time_in_minutes > 0").selectExpr(
        "receipt_id",
        *_SITE_KEY,
        "delivery_time_in_minutes AS delivery_minutes",
        "pickup AS begins",
        f"pickup + delivery_time_in_minutes * {_MICROS_PER_MINUTE}L AS ends",
    )
    return preparations, deliveries


def _micros_to_minutes(micros_sql: str) -> Column:
    return F.expr(micros_sql).cast("double") / _MICROS_PER_MINUTE
