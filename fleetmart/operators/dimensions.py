"""Dimension tables of a star schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayname,
    dayofmonth,
    dayofweek,
    explode,
    floor,
    format_string,
    lit,
    minute,
    month,
    monthname,
    quarter,
    second,
    sequence,
    to_date,
    weekday,
    weekofyear,
    when,
    year,
)

from fleetmart.functions.dates import is_weekend
from fleetmart.functions.keys import date_key, hash_key, time_key
from fleetmart.functions.sql_text import sql_literal, quoted
from fleetmart.operators.columnwise import stack
from fleetmart.operators.sets import union_all


def entity_dimension(
    source_dfs: Iterable[DataFrame], business_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Return the distinct business keys of all sources, with a hashed surrogate key that is null if any part is."""
    entities_df = union_all(df.select(*business_key) for df in source_dfs).distinct()
    return entities_df.select(
        hash_key(*business_key).alias(surrogate_key), *business_key
    )


def date_spine(source_dfs: Iterable[DataFrame]) -> DataFrame:
    """Build a date spine from the earliest to the latest date in the single-column sources, with ISO week fields."""
    date_range_df = union_all(df.toDF("day") for df in source_dfs).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    full_date = col("full_date")
    return date_range_df.select(
        explode(sequence("first", "last")).alias("full_date")
    ).select(
        *_calendar_fields(full_date),
        monthname(full_date).alias("month_name"),
        weekofyear(full_date).alias("week_of_year"),
        dayofmonth(full_date).alias("day_of_month"),
        (weekday(full_date) + 1).alias("day_of_week"),
        dayname(full_date).alias("day_name"),
        is_weekend(full_date).alias("is_weekend"),
    )


def observed_date_dimension(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Build a date dimension from observed dates only, with full month names and weeks starting on Sunday."""
    full_date = col("full_date")
    return (
        df.select(to_date(timestamp_col).alias("full_date"))
        .dropna()
        .distinct()
        .select(
            *_calendar_fields(full_date),
            date_format(full_date, "MMMM").alias("month_name"),
            dayofmonth(full_date).alias("day"),
            dayofweek(full_date).alias("day_of_week"),
            dayname(full_date).alias("day_name"),
            is_weekend(full_date).alias("is_weekend"),
        )
    )


def time_dimension(
    df: DataFrame, timestamp_col: str, periods: Sequence[str]
) -> DataFrame:
    """Build a time dimension with one row per observed second of the day, labelled with its period of day."""
    times_df = df.select(
        time_key(timestamp_col).alias("time_key"),
        F.hour(timestamp_col).alias("hour"),
        minute(timestamp_col).alias("minute"),
        second(timestamp_col).alias("second"),
    )
    return (
        times_df.dropna()
        .distinct()
        .select(
            "time_key",
            format_string("%02d:%02d:%02d", "hour", "minute", "second").alias(
                "full_time"
            ),
            "hour",
            "minute",
            "second",
            period_of_day(col("hour"), periods).alias("period_of_day"),
        )
    )


def period_of_day(hour: Column, periods: Sequence[str]) -> Column:
    """Map an hour to its period name, where ``periods`` divide the day into equal buckets from midnight."""
    return lit(list(periods))[floor(hour * len(periods) / 24).cast("int")]


def code_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, tuple[str, Mapping[int, str]]],
    keep_null: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct ``code`` values and their descriptions per ``dimension``, in a single pass.

    ``dimensions`` maps each name to its source column and code labels. Null codes are kept only for
    the dimensions listed in ``keep_null``.
    """
    specs = [
        {"dimension": sql_literal(name), "code": quoted(column)}
        for name, (column, _) in dimensions.items()
    ]
    codes_df = (
        stack(df, [], specs)
        .filter(col("code").isNotNull() | col("dimension").isin(*keep_null))
        .distinct()
    )
    descriptions = (
        when(col("dimension") == name, describe_code("code", labels))
        for name, (_, labels) in dimensions.items()
    )
    return codes_df.withColumn("description", coalesce(*descriptions))


def describe_code(column: str, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, defaulting to ``Other`` for null and unmapped codes."""
    return coalesce(
        *(when(col(column) == code, label) for code, label in labels.items()),
        lit("Other"),
    )


def _calendar_fields(full_date: Column) -> list[Column]:
    return [
        date_key(full_date).alias("date_key"),
        full_date,
        year(full_date).alias("year"),
        quarter(full_date).alias("quarter"),
        month(full_date).alias("month"),
    ]
