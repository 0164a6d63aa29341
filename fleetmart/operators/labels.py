"""Label observations by whether an event follows within a prediction horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftright,
    unix_date,
    when,
    year,
)

from fleetmart.sources.workspace import materialize

LABEL_STATUSES = (
    "POSITIVE",
    "NEGATIVE",
    "CENSORED",
    "SAME_DAY_FAILURE",
    "POST_FAILURE",
)


def target_name(horizon: int) -> str:
    return f"target_{horizon}d"


def label_columns(horizon: int) -> dict[str, str]:
    """Return the names and types of the columns added by ``horizon_labels``."""
    date_cols = dict.fromkeys(["first_failure_date", "last_seen_date"], "date")
    return date_cols | {
        "days_to_failure": "int",
        "label_status": "string",
        target_name(horizon): "int",
    }


def failure_summary(failures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each entity's ``first_failure_date`` and ``failure_event_count``, ignoring null failure dates."""
    return (
        failures.filter(col("failure_date").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min("failure_date").alias("first_failure_date"),
            count("*").alias("failure_event_count"),
        )
    )


def observed_span(
    observations: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return each entity's ``first_seen_date``, ``last_seen_date`` and count of distinct ``observed_days``."""
    return (
        observations.select(*keys, date_col)
        .distinct()
        .groupBy(*keys)
        .agg(
            F.min(date_col).alias("first_seen_date"),
            F.max(date_col).alias("last_seen_date"),
            count(date_col).alias("observed_days"),
        )
    )


def derive_labels(date_col: str, horizon: int) -> dict[str, Column]:
    """Build the label expressions from the observation, first failure and last seen dates.

    A row is NEGATIVE only if the entity was still observed a full horizon later. Otherwise its
    outcome is unknown: it is CENSORED and, like rows on or after the failure date, has a null target.
    """
    days_to_failure = datediff("first_failure_date", date_col)
    status = (
        when(days_to_failure < 0, "POST_FAILURE")
        .when(days_to_failure == 0, "SAME_DAY_FAILURE")
        .when(days_to_failure <= horizon, "POSITIVE")
        .when(datediff("last_seen_date", date_col) >= horizon, "NEGATIVE")
        .otherwise("CENSORED")
    )
    target = when(
        status.isin("POSITIVE", "NEGATIVE"), (status == "POSITIVE").cast("int")
    )
    return {
        "days_to_failure": days_to_failure,
        "label_status": status,
        target_name(horizon): target,
    }


def horizon_labels(
    df: DataFrame, failures: DataFrame, keys: Sequence[str], date_col: str, horizon: int
) -> DataFrame:
    """Label a table with one row per entity and day using the entity's first ``failure_date``.

    The join and the window both partition by the entity keys, so they share a shuffle with the rolling features.
    """
    first_failures = failure_summary(failures, keys).drop("failure_event_count")
    return (
        df.join(first_failures, list(keys), "left")
        .withColumn("last_seen_date", F.max(date_col).over(Window.partitionBy(*keys)))
        .withColumns(derive_labels(date_col, horizon))
    )


def filter_complete_followup(
    observations: DataFrame, failures: DataFrame, date_col: str, horizon: int
) -> DataFrame:
    """Keep observations made at least ``horizon`` days before the last failure of their calendar year.

    Later observations would look healthy only because the label data ends.
    """
    bounds = failures.groupBy(year("failure_date").alias("_year")).agg(
        F.max("failure_date").alias("_bound")
    )
    # Safe to broadcast: one row per calendar year.
    joined = observations.join(broadcast(bounds), year(date_col) == col("_year"))
    return joined.filter(datediff("_bound", date_col) >= horizon).drop(
        "_year", "_bound"
    )


def event_within_horizon(
    observations: DataFrame,
    failures: DataFrame,
    keys: Sequence[str],
    date_col: str,
    horizon: int,
) -> DataFrame:
    """Add a target column: 1 if any failure with the same keys occurs 1 to ``horizon`` days later, else 0.

    The range join is rewritten as an equi-join. The days preceding each failure are encoded in one
    bitmap per key and 64-day block, so an observation joins to at most one row regardless of the
    number of failures.
    """
    failure_day = unix_date("failure_date")
    positive_days = failures.dropna(subset=[*keys, "failure_date"]).select(
        *keys, explode(sequence(failure_day - horizon, failure_day - 1)).alias("_day")
    )
    bitmaps = positive_days.groupBy(*keys, shiftright("_day", 6).alias("_block")).agg(
        expr("bit_or(shiftleft(1L, _day & 63))").alias("_mask")
    )
    target = coalesce(
        getbit("_mask", unix_date(date_col).bitwiseAND(63)).cast("int"), lit(0)
    )
    return (
        observations.withColumn("_block", shiftright(unix_date(date_col), 6))
        .join(materialize(bitmaps), [*keys, "_block"], "left")
        .withColumn(target_name(horizon), target)
        .drop("_block", "_mask")
    )
