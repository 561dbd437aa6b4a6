"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    unix_micros,
)

from storetide.functions import as_column
from storetide.rules import DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_div(value: Column | str, width: int) -> Column:
    """Floor-divide ``value`` by ``width`` to get its bucket index. Also handles negative values."""
    return floor(as_column(value) / width)


def floor_to(value: Column | str, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return floor_div(value, width) * width


def ceil_to(value: Column | str, width: int) -> Column:
    """Round ``value`` up to a multiple of ``width``."""
    return ceil(as_column(value) / width) * width


def epoch_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to days since 1970-01-01."""
    return floor_div(seconds, DAY)


def weekday_index(day: Column | str) -> Column:
    """Return the weekday, from 0 (Monday) to 6 (Sunday). Epoch day 0 was a Thursday."""
    return pmod(as_column(day) + 3, 7)


def week_start_day(day: Column | str) -> Column:
    """Truncate an epoch day to the Monday of its week."""
    return as_column(day) - weekday_index(day)


def day_to_date(day: Column | str) -> Column:
    """Convert an epoch day to a date."""
    return date_from_unix_date(as_column(day).cast("int"))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal; ``lit`` alone would interpret ``value`` in the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column | str) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return expr(_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch seconds, rounding down."""
    return floor(_interval_since_epoch(timestamp).cast("decimal(18,6)")).cast("bigint")


def within_seconds_after(
    timestamp: Column | str, start_epoch: Column | str, max_seconds: int
) -> Column:
    """Check whether a UTC TIMESTAMP_NTZ is 0 to ``max_seconds`` after ``start_epoch`` (seconds), without rounding."""
    one_second = expr("INTERVAL 1 SECOND")
    start = as_column(start_epoch)
    return _interval_since_epoch(timestamp).between(
        one_second * start, one_second * (start + max_seconds)
    )


def _interval_since_epoch(timestamp: Column | str) -> Column:
    return as_column(timestamp) - expr(_EPOCH)
