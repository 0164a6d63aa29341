"""Strict string parsers. Invalid input returns null instead of raising an error.

Spark's casts alone are too lenient here: they accept ``NaN``, non-ASCII digits, ``2018-1`` and
time zone suffixes. Each parser therefore validates the format first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, nullif, trim, when

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER = rf"^ *{_DIGITS} *\z"
_NUMBER = rf"^ *{_DIGITS}(?:[eE][+-]?\d++)? *\z"
_COMPACT_DATE = r"^(?!0000)\d{8}\z"
_TIMESTAMP = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)? *\z"


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse an ASCII decimal with optional sign, fraction and exponent, rounding half away from zero."""
    # Rescaling a value such as 1e-999999999 would take minutes, and it rounds to zero anyway.
    scientific = when(F.abs(text.try_cast("double")) < 1e-40, lit("0")).otherwise(text)
    number = when(text.rlike(_PLAIN_NUMBER), text).when(text.rlike(_NUMBER), scientific)
    return number.try_cast(decimal_type)


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal string as a rounded bigint (``12.7`` becomes 13), or null if out of range."""
    return parse_decimal(text, "decimal(38,0)").try_cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_compact_date(text: Column) -> Column:
    """Parse a valid YYYYMMDD date of exactly eight digits."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE), iso_date).try_cast("date")


def parse_clock_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with optional ``HH:MM[:SS[.ffffff]]`` as a timestamp without time zone."""
    return when(text.rlike(_TIMESTAMP), text).try_cast("timestamp_ntz")


def parse_code(text: Column) -> Column:
    """Trim surrounding spaces, preserving case. Return null if the result is empty."""
    return nullif(trim(text), lit(""))
