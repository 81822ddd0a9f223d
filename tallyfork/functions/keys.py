"""Key expressions that identify an order and its line items.

Channels reuse their short order ids, so each order has two composite keys. The primary key
(id, location, local date) uniquely identifies an order. The alternate key (id, pickup time, subtotal)
does not need a location and is the join key between the order feed and the item feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfork.rules import Rules

# Delimiter between key components, and the placeholders for a null time or amount.
SEPARATOR = " - "
MISSING_TIME_PLACEHOLDER = "NaT"
MISSING_AMOUNT_PLACEHOLDER = "nan"


def repair_order_id(raw_id: Column) -> Column:
    """Restore an id such as 123E3 that a spreadsheet converted to scientific notation (1.23E+05)."""
    mantissa = F.replace(F.substring_index(raw_id, "E+", 1), F.lit("."))
    exponent = F.substring_index(raw_id, "E+", -1).try_cast("decimal(38,0)") - 2
    is_corrupted = raw_id.contains("E+") & raw_id.rlike(r"(?s)\A(?>.*?E\+)[0-9]+\z")
    return F.coalesce(
        F.when(is_corrupted, F.concat(mantissa, F.lit("E"), exponent.cast("string"))),
        raw_id,
    )


def order_id(raw_id: Column) -> Column:
    """Return the repaired id prefixed with '#', which stops spreadsheets from parsing it as a number."""
    return _null_if_missing(
        raw_id, F.concat_ws("", F.lit("#"), repair_order_id(raw_id))
    )


def primary_key(order_id_col: Column, location: Column, placed_date: Column) -> Column:
    """Build the key '#id - location - date'; null if the id or location is null."""
    key = F.concat_ws(
        SEPARATOR,
        order_id_col,
        location,
        _coalesce_placeholder(placed_date.cast("string"), MISSING_TIME_PLACEHOLDER),
    )
    return _null_if_missing(order_id_col, _null_if_missing(location, key))


def alternate_key(
    order_id_col: Column, local_pickup: Column, subtotal: Column
) -> Column:
    """Build the key '#id - pickup date - pickup time - subtotal'; null only if the id is null."""
    date_and_time = F.replace(local_pickup.cast("string"), F.lit(" "), F.lit(SEPARATOR))
    key = F.concat_ws(
        SEPARATOR,
        order_id_col,
        _coalesce_placeholder(
            date_and_time,
            MISSING_TIME_PLACEHOLDER + SEPARATOR + MISSING_TIME_PLACEHOLDER,
        ),
        _coalesce_placeholder(_format_amount(subtotal), MISSING_AMOUNT_PLACEHOLDER),
    )
    return _null_if_missing(order_id_col, key)


def has_pickup_time(alt_key: Column) -> Column:
    """Check whether an alternate key includes a pickup time, making it specific enough to identify duplicates."""
    return ~alt_key.contains(SEPARATOR + MISSING_TIME_PLACEHOLDER + SEPARATOR)


def pickup_date(alt_key: Column) -> Column:
    """Extract the local pickup date from an alternate key; null if it has none."""
    return F.split_part(alt_key, F.lit(SEPARATOR), F.lit(-3)).try_cast("date")


def product_ref(code: Column, name: Column, rules: Rules) -> Column:
    """Return a product's identifier within an order: its code, or its name if the code is missing."""
    return F.when(code == rules.missing_code, name).otherwise(code)


def item_key(alt_key: Column, product: Column) -> Column:
    """Build the join key between basket lines and their prices. It is not unique within an order."""
    return F.concat(alt_key, F.lit(" "), product)


def _null_if_missing(component: Column, key: Column) -> Column:
    """Return the key, or null if the component is null.

    Joins null-check their keys first. With nvl2, Spark checks the component instead and evaluates the key only once.
    """
    return F.nvl2(component, key, F.lit(None))


def _coalesce_placeholder(text: Column, placeholder: str) -> Column:
    return F.coalesce(text, F.lit(placeholder))


def _format_amount(amount: Column) -> Column:
    """Format a two-decimal amount, dropping at most one trailing zero: 12.0, 24.5, 12.34."""
    text = amount.cast("string")
    return F.left(text, F.length(text) - text.endswith("0").cast("int"))
