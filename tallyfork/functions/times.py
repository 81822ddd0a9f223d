"""Date and time arithmetic on TIMESTAMP_NTZ values in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
_SECONDS_BEFORE_1970 = (date(1970, 1, 1) - date.min).days * SECONDS_PER_DAY
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal for a UTC time. A plain literal would be interpreted in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch. Measuring from year 1 makes the cast round down."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    ) - _SECONDS_BEFORE_1970


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return ((timestamp - F.expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def ntz_to_timestamp(utc: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to the TIMESTAMP type that watermarks require."""
    return F.timestamp_micros(epoch_micros(utc))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids date_trunc, which converts through the session time zone."""
    return from_epoch_seconds(
        F.floor(epoch_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def to_local_time(utc: Column, zone: str) -> Column:
    """Convert UTC to wall-clock time in the given zone, applying daylight saving and dropping fractional seconds."""
    return from_epoch_seconds(_local_seconds(utc, zone))


def local_date(utc: Column, zone: str) -> Column:
    """Return the calendar date of a UTC timestamp in the given time zone."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(utc, zone) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def order_month() -> Column:
    """Derive the `order_month` column from `order_placed_date`."""
    return truncate_to_month("order_placed_date").alias("order_month")


def format_time_of_day(local_time: Column) -> Column:
    """Format a local time as HH:mm:ss. Avoids date_format, which converts through the session time zone."""
    return F.substring_index(local_time.cast("string"), " ", -1)


def hours_interval(hours: int) -> Column:
    """Build an interval of the given number of hours for timestamp arithmetic and comparisons."""
    return F.make_dt_interval(hours=F.lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from start to end, rounded down."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")


def _local_seconds(utc: Column, zone: str) -> Column:
    """Return the wall-clock time in the given zone as epoch seconds.

    from_utc_timestamp resolves the zone once, whereas convert_timezone parses its name for every row.
    """
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds(utc)), zone)
    )
