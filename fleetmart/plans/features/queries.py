"""Feature jobs. Each reads a directory of source tables and writes any output tables to a new scratch store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.errors import EmptyInputError
from fleetmart.operators.merge import incremental_rows
from fleetmart.operators.windows import rolling_features_of_readings
from fleetmart.plans.features import cohort, table
from fleetmart.plans.features.spec import (
    ALL_FEATURES,
    FEATURE_TABLES,
    FULL_VARIANT,
    REALLOCATED_SECTORS_SPEC,
    FeatureSpec,
)
from fleetmart.plans.features.table import BuildScope
from fleetmart.plans.telemetry import star, typed
from fleetmart.plans.telemetry.queries import (
    build_star,
    land_archives,
    merge_staged_reload,
)
from fleetmart.plans.telemetry.reports import filter_identified_readings
from fleetmart.plans.telemetry.warehouse import find_affected_dates
from fleetmart.schemas.telemetry import (
    DATASETS,
    DRIVE_KEY_COLUMNS,
    DRIVE_DAY_KEY_COLUMNS,
    RECORD_KEY,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.relations import read_table
from fleetmart.sources.store import Snapshot, TableStore
from fleetmart.sources.workspace import materialized

TRIAL_SCOPE = BuildScope(date(2019, 1, 1), date(2019, 1, 31), drive_limit=100)
REFRESH_CUTOFF = date(2019, 11, 30)

_EXCERPT_COLUMNS = REALLOCATED_SECTORS_SPEC.columns()
# Power cycles and temperature.
_CORRECTED_SPEC = FeatureSpec(attributes=(12, 194))


def load_typed_fleet(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the typed readings and failures from a data directory."""
    return read_table(spark, data_dir, "smart_readings"), read_table(
        spark, data_dir, "drive_failures"
    )


def cohort_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid MC1 drive-days, and quarantine the other MC1 readings."""
    return cohort.build_cohort_days(
        TableStore.scratch(spark), read_table(spark, data_dir, "smart_readings")
    )


def cohort_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarantined MC1 readings with their rejection reasons."""
    return cohort.quarantined_readings(
        read_table(spark, data_dir, "smart_readings")
    ).select(*RECORD_KEY, *DRIVE_DAY_KEY_COLUMNS, "audit_reason")


def rolling_trend_features(
    spark: SparkSession, data_dir: str, measure: str = "r_5"
) -> DataFrame:
    """Compute one measure's rolling means, counts and shifts for every reading of every model."""
    readings = filter_identified_readings(
        read_table(spark, data_dir, "smart_readings")
    ).select(*RECORD_KEY, *DRIVE_DAY_KEY_COLUMNS, measure)
    return rolling_features_of_readings(
        readings,
        DRIVE_KEY_COLUMNS,
        "observation_date",
        [measure],
        ALL_FEATURES.windows,
        RECORD_KEY,
    )


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each MC1 drive-day for failure within 30 days, censoring those whose outcome is unknown."""
    readings, failures = load_typed_fleet(spark, data_dir)
    labelled = table.add_label_columns(
        cohort.cohort_days(readings, ()), cohort.cohort_failures(failures), ALL_FEATURES
    )
    return labelled.select(
        "smart_daily_key", "ssd_key", "observation_date", *ALL_FEATURES.labels
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of the labels per year."""
    return table.compute_label_distribution(horizon_labels(spark, data_dir))


def pre_failure_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each MC1 measure's daily trend before the first failure with a healthy-drive baseline."""
    readings, failures = load_typed_fleet(spark, data_dir)
    labelled = table.add_label_columns(
        cohort.cohort_days(readings), cohort.cohort_failures(failures), ALL_FEATURES
    )
    with materialized(labelled) as materialized_df:
        return table.compute_failure_trajectories(
            materialized_df, ALL_FEATURES.measures()
        )
