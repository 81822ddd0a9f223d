"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfork.schemas import MONEY


def round_to_cents(amount: Column) -> Column:
    """Round to cents using banker's rounding (half to even); null if the result overflows the MONEY type."""
    return F.bround(amount, 2).try_cast(MONEY)


def cents_to_units(cents: Column) -> Column:
    """Convert a price in cents to major currency units."""
    return round_to_cents(cents * F.lit(Decimal("0.01")))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.zeroifnull(amount)


def sum_where(amount: Column | str, where: Column | None = None) -> Column:
    """Compute the exact sum over rows matching an optional condition, ignoring nulls; 0 if there are no values."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return zero_if_null(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division would round the quotient; null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def combined_tips(null_as_zero: bool) -> Column:
    """Add the restaurant and driver tips. The result is null if either is null, unless `null_as_zero` is set."""
    if null_as_zero:
        return zero_if_null("rx_tip") + zero_if_null("driver_tip")
    return F.col("rx_tip") + F.col("driver_tip")
