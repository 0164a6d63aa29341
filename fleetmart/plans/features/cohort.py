"""Cohort days, the feature job's input: one valid reading per MC1 drive and day.

A reading is quarantined if it lacks a disk id or date, has no raw or no normalised value, or
shares its drive-day with another usable reading. All such duplicates are quarantined, because many
devices report under one placeholder serial and their readings describe different drives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, upper, when

from fleetmart.errors import ValidationError
from fleetmart.functions.nulls import any_not_null
from fleetmart.operators.checks import check_unique
from fleetmart.operators.cleaning import drop_repeated_keys, where_wide
from fleetmart.plans.features.spec import ALL_FEATURES, IDENTITY_COLUMNS
from fleetmart.plans.telemetry.clean import is_cohort
from fleetmart.plans.telemetry.star import build_daily_fact, build_event_fact
from fleetmart.schemas.telemetry import (
    COHORT_MEASURES,
    DRIVE_KEY_COLUMNS,
    DRIVE_DAY_KEY_COLUMNS,
    RECORD_KEY,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.store import TableStore
from fleetmart.sources.workspace import materialize

COHORT_DAYS = "cohort_days"
COHORT_QUARANTINE = "cohort_set_aside"


def cohort_days(
    readings: DataFrame, measures: Sequence[str] = COHORT_MEASURES
) -> DataFrame:
    """Return the cohort's valid drive-days with their keys and the given measures."""
    daily_fact = build_daily_fact(
        drop_repeated_keys(_candidate_readings(readings), DRIVE_DAY_KEY_COLUMNS),
        [*DRIVE_KEY_COLUMNS, *measures],
    )
    return daily_fact.withColumn("model_code", upper("model_code")).selectExpr(
        *IDENTITY_COLUMNS, *measures
    )


def usable_fact_rows(daily_fact: DataFrame) -> DataFrame:
    """Filter the cohort's daily fact table to the same drive-days that ``cohort_days`` returns."""
    has_measures = any_not_null(ALL_FEATURES.measures("R")) & any_not_null(
        ALL_FEATURES.measures("N")
    )
    return drop_repeated_keys(
        where_wide(daily_fact, has_measures), ["ssd_key", "observation_date"]
    )


def cohort_failures(failures: DataFrame) -> DataFrame:
    """Build the cohort's failure fact table."""
    return build_event_fact(failures.filter(is_cohort()))


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Return the cohort's rejected readings, each with its ``audit_reason``."""
    duplicate_keys = materialize(
        check_unique(_candidate_readings(readings), DRIVE_DAY_KEY_COLUMNS)
    )
    cohort_readings = readings.filter(is_cohort()).withColumn(
        "defect", _rejection_reason()
    )
    reason = coalesce(
        "defect", when(col("row_count").isNotNull(), "REPEATED_DRIVE_DAY")
    )
    audited = cohort_readings.join(
        duplicate_keys, list(DRIVE_DAY_KEY_COLUMNS), "left"
    ).withColumn("audit_reason", reason)
    return audited.dropna(subset="audit_reason").selectExpr(
        *RECORD_KEY,
        "source_date",
        *DRIVE_DAY_KEY_COLUMNS,
        *COHORT_MEASURES,
        "audit_reason",
    )


def build_cohort_days(store: TableStore, readings: DataFrame) -> DataFrame:
    """Write the cohort days and the quarantined readings, and return the cohort days.

    Nothing is committed unless their combined row count matches the number of cohort readings.
    """
    staged_days, staged_quarantine, expected_count = run_concurrently(
        store.spark,
        lambda: store.stage(COHORT_DAYS, cohort_days(readings)),
        lambda: store.stage(COHORT_QUARANTINE, quarantined_readings(readings)),
        readings.filter(is_cohort()).count,
    )
    if (
        actual_count := store.read(staged_days)
        .select()
        .union(store.read(staged_quarantine).select())
        .count()
    ) != expected_count:
        raise ValidationError(
            f"Attaching drive and date keys turned {expected_count} cohort readings into {actual_count}"
        )
    store.commit({COHORT_DAYS: staged_days, COHORT_QUARANTINE: staged_quarantine})
    return store.read(staged_days)


def _rejection_reason() -> Column:
    """Return the first row-level check that a reading fails, or null if it passes them all."""
    return (
        when(col("disk_id").isNull(), "NO_DISK_ID")
        .when(col("observation_date").isNull(), "NO_DATE")
        .when(~any_not_null(ALL_FEATURES.measures("R")), "NO_RAW_VALUE")
        .when(~any_not_null(ALL_FEATURES.measures("N")), "NO_NORMALISED_VALUE")
    )


def _candidate_readings(readings: DataFrame) -> DataFrame:
    return where_wide(readings.filter(is_cohort()), _rejection_reason().isNull())
