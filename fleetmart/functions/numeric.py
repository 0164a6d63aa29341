"""Arithmetic used by reports and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_divide,
    try_multiply,
    try_subtract,
)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if the total is zero."""
    return try_divide(try_multiply(lit(100.0), part), total)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return the percentage, rounded half away from zero to six decimal places."""
    return F.round(percent(part, total), 6)


def decimal_difference(value: str, baseline: str) -> Column:
    """Subtract two decimal columns and cast to double, falling back to double arithmetic on overflow."""
    double_diff = col(value).cast("double") - col(baseline).cast("double")
    return coalesce(try_subtract(value, baseline).cast("double"), double_diff)
