"""Surrogate keys.

Each key is a pure function of the business key, so fact tables can compute foreign keys without
joining a dimension, and keys are stable across rebuilds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    floor,
    hour,
    lit,
    make_date,
    minute,
    month,
    pmod,
    second,
    sha2,
    year,
)


def hash_key(first: Column | str, *others: Column | str) -> Column:
    """Return the hex SHA-256 of the parts joined by ``|``, or null if any part is null."""
    parts = [_as_string(first)]
    for part in others:
        parts += [lit("|"), _as_string(part)]
    return sha2(concat(*parts), 256)


def date_key(date_col: Column | str) -> Column:
    """Encode a date as a YYYYMMDD integer."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Convert a ``date_key`` back to a date."""
    return make_date(floor(key / 10000), floor(pmod(key, 10000) / 100), pmod(key, 100))


def time_key(timestamp_col: Column | str) -> Column:
    """Encode a timestamp's time of day as an HHMMSS integer, dropping fractional seconds."""
    return (
        hour(timestamp_col) * 10000
        + minute(timestamp_col) * 100
        + second(timestamp_col)
    )


def _as_string(part: Column | str) -> Column:
    return (col(part) if isinstance(part, str) else part).cast("string")
