"""Parse an order's two delimited basket strings into lines."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfork.functions import labels
from tallyfork.functions.text import substring_after, is_blank, strip
from tallyfork.operators.items import add_item_keys
from tallyfork.rules import DEFAULT_RULES, Rules
from tallyfork.schemas import QUANTITY

# A basket is encoded as codes 'P-1: 2, M-1: 2' and names '2 Taco, 2 Large'.
LINE_SEPARATOR = ", "
QUANTITY_SEPARATOR = ": "


def has_basket() -> Column:
    """Return whether a clean order lists any product. Orders without one are excluded from both fact tables."""
    return ~is_blank(F.col("product_name"))


def explode_baskets(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode orders into one row per basket line, keeping the other order columns. Requires no shuffle.

    Codes and names are zipped by position and truncated to the shorter list. The quantity comes from the code.
    """
    lines = (
        orders.filter(has_basket())
        .select("*", _explode_code_name_pairs())
        .filter("piece.code IS NOT NULL AND piece.name IS NOT NULL")
        .withColumns(line_values(rules))
        .drop("offset", "piece")
    )
    return add_item_keys(lines, rules)


def filter_reporting_period(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep orders or lines placed on or after the reporting start date."""
    return df.filter(f"order_placed_date >= DATE '{rules.reporting_start.isoformat()}'")


@cache
def _explode_code_name_pairs() -> Column:
    codes = F.split("product_plu", LINE_SEPARATOR)
    names = F.split("product_name", LINE_SEPARATOR)
    return F.posexplode(F.arrays_zip(codes.alias("code"), names.alias("name"))).alias(
        "offset", "piece"
    )


@cache
def line_values(rules: Rules) -> dict[str, Column]:
    """Build a line's column expressions from its basket `offset` and its code/name struct `piece`."""
    code = F.col("piece.code")
    name = F.col("piece.name")
    return {
        "line_pos": F.col("offset") + 1,
        "product_plu": strip(
            labels.code_or_missing_marker(
                F.substring_index(code, QUANTITY_SEPARATOR, 1), rules
            )
        ),
        "product_name": strip(
            labels.standardize_terms(substring_after(name, " "), rules)
        ),
        "quantity": substring_after(code, QUANTITY_SEPARATOR).try_cast(QUANTITY),
    }
