"""Row-wise null checks across multiple columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, expr, size

from fleetmart.functions.sql_text import any_of, quoted


def any_not_null(columns: Iterable[str]) -> Column:
    """Check whether any column is non-null, short-circuiting on the first match."""
    return expr(any_of(f"{quoted(name)} IS NOT NULL" for name in columns))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all columns are non-null. Supports predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def null_flags(columns: Iterable[str]) -> Column:
    """Return a boolean array in column order that is true where the column is null."""
    return expr(
        "array(" + ", ".join(f"{quoted(name)} IS NULL" for name in columns) + ")"
    )


def non_null_count(columns: Iterable[str]) -> Column:
    """Count the non-null columns in each row."""
    return size(array_remove(null_flags(columns), True))


def any_null_mismatch(pairs: Iterable[tuple[str, str]]) -> Column:
    """Check whether any column pair has exactly one null."""
    return expr(
        any_of(f"({quoted(a)} IS NULL) != ({quoted(b)} IS NULL)" for a, b in pairs)
    )
