"""UTC hour and day helpers, computed from Unix time so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR


def timestamp_lit(seconds: int) -> Column:
    """Return a timestamp literal for a Unix time in seconds."""
    return expr(f"timestamp_seconds({seconds})")


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the epoch and ``time``."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    return timestamp_seconds(period_number(time, seconds) * seconds)


def truncate_to_hour(time: Column | str) -> Column:
    return period_start(time, HOUR)


def to_utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def add_seconds(time: Column | str, seconds: int | Column) -> Column:
    """Add a number of elapsed seconds to ``time``."""
    return timestamp_seconds(unix_seconds(time) + seconds)
