"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    datediff,
    floor,
    hour,
    lit,
    minute,
    substring_index,
    to_date,
    unix_seconds,
    weekday,
)


def in_date_range(
    date_col: Column | str, start: date | None, end: date | None
) -> Column:
    """Check whether a date is in an inclusive range. Either bound may be None for an open range."""
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    after_start = date_col >= start if start else lit(True)
    before_end = date_col <= end if end else lit(True)
    return after_start & before_end


def is_weekend(date_col: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(date_col) >= 5


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86400).cast("int"))


def minutes_between(start: str, end: str) -> Column:
    """Count the minute boundaries between two wall-clock timestamps, so 10:00:59 to 10:01:01 is 1."""
    days = datediff(to_date(end), to_date(start)).cast("bigint")
    return (days * 24 + hour(end) - hour(start)) * 60 + minute(end) - minute(start)


def format_hour(timestamp_col: str) -> Column:
    """Truncate a wall-clock timestamp to the hour and format it as ``YYYY-MM-DD HH:00:00``."""
    return concat(
        substring_index(col(timestamp_col).cast("string"), ":", 1), lit(":00:00")
    )
