"""Resolve each order's raw site name to its canonical site."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.functions.labels import folded_location
from tallyfork.functions.times import local_date, to_local_time
from tallyfork.operators.sizing import broadcast_if_small
from tallyfork.rules import DEFAULT_RULES, Rules


def build_site_lookup(aliases: DataFrame, moves: DataFrame) -> DataFrame:
    """Build a lookup with one row per known spelling, its canonical name and its licence move, if any.

    If a spelling maps to several names, the smallest is used so that a bad entry cannot duplicate orders in the join.
    Assumes at most one move per licence.
    """
    canonical_names = aliases.groupBy(F.expr("location_name AS spelling")).agg(
        F.expr("min(cleaned_name) AS alias_name")
    )
    licence_moves = moves.selectExpr(
        "from_name AS alias_name",
        "to_name AS moved_to",
        "through_date AS moved_through",
    )
    return broadcast_if_small(canonical_names.join(licence_moves, "alias_name", "left"))


def add_location(
    feed: DataFrame, site_lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add local_placed, order_placed_date, alias_name and location. Unknown spellings resolve to null.

    For a reused licence, orders up to and including the cutoff date are assigned to the site it previously served.
    """
    return (
        feed.withColumns(_spelling_and_date_columns(rules))
        .join(site_lookup, "spelling", "left")
        .withColumn(
            "location",
            F.expr("IF(order_placed_date <= moved_through, moved_to, alias_name)"),
        )
        .drop("spelling", "moved_to", "moved_through")
    )


def validate_aliases(aliases: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per spelling, flagging those that map to several names or can never match a feed row."""
    spelling = F.col("location_name")
    return (
        aliases.filter(spelling.isNotNull())
        .groupBy(spelling)
        .agg(
            F.min("cleaned_name").alias("cleaned_name"),
            F.count("*").alias("entry_count"),
            (~F.min("cleaned_name").eqNullSafe(F.max("cleaned_name"))).alias(
                "is_conflicting"
            ),
        )
        .withColumn("is_unreachable", folded_location(spelling, rules) != spelling)
    )


@cache
def _spelling_and_date_columns(rules: Rules) -> dict[str, Column]:
    created_utc = F.col("created_time_utc")
    return {
        "spelling": folded_location(F.col("location_name"), rules),
        "local_placed": to_local_time(created_utc, rules.time_zone),
        "order_placed_date": local_date(created_utc, rules.time_zone),
    }
