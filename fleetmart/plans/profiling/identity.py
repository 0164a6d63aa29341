"""Drive identity profiles: model distribution, most frequent disk ids, ids shared between models, and duplicate drive-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count, lit, size, to_date, when

from fleetmart.operators import duplicates
from fleetmart.operators.checks import check_unique
from fleetmart.operators.distributions import group_distribution, top_entities
from fleetmart.operators.ranking import with_totals
from fleetmart.plans.profiling.missingness import YEAR_COLUMN, with_data_year
from fleetmart.plans.telemetry.clean import is_cohort
from fleetmart.plans.telemetry.reports import filter_identified_readings
from fleetmart.plans.telemetry.typed import data_year
from fleetmart.schemas.telemetry import (
    DRIVE_KEY_COLUMNS,
    DRIVE_DAY_KEY_COLUMNS,
    MEASURES,
)
from fleetmart.sources.workspace import materialize

FAILURE_POPULATION = "failures"


def compute_model_distribution(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute the model distribution of each year's readings and of the failures, ranking the cohort first."""
    records = _union_populations(readings, failures).withColumn("day", to_date("time"))
    return group_distribution(
        records, ["population"], "model_code", "disk_id", "day", is_cohort()
    ).select(
        "population",
        "model_code",
        when(col("in_focus"), "TARGET_MC1")
        .otherwise("OTHER_MODEL")
        .alias("model_group"),
        "record_count",
        col("entity_count").alias("disk_count"),
        "first_date",
        "last_date",
        "record_percent",
        "display_rank",
    )


def find_top_disks_by_count(
    readings: DataFrame,
    failures: DataFrame,
    yearly_limit: int = 50,
    failure_limit: int = 100,
) -> DataFrame:
    """Return the top disk ids by reading count per year and by failure label count."""
    ranked = top_entities(
        _union_populations(readings, failures),
        ["population"],
        "disk_id",
        "model_code",
        "time",
        max(yearly_limit, failure_limit),
    )
    limit = when(col("population") == FAILURE_POPULATION, failure_limit).otherwise(
        yearly_limit
    )
    return ranked.filter(col("rank") <= limit).select(
        "population",
        col("rank").alias("disk_rank"),
        "disk_id",
        "record_count",
        col("attribute_count").alias("model_count"),
        "first_at",
        "last_at",
    )


def find_shared_disk_ids(readings: DataFrame) -> DataFrame:
    """Find disk ids that appear under multiple models, within each year and across years."""
    return duplicates.find_key_conflicts(
        with_data_year(readings),
        YEAR_COLUMN,
        "disk_id",
        "model_code",
        "observation_date",
    ).select(
        "scope",
        "disk_id",
        size("values").cast("bigint").alias("model_count"),
        array_join("values", ", ").alias("model_codes"),
        "record_count",
        "first_observation",
        "last_observation",
        col("period_count").alias("year_count"),
        col("first_period").alias("first_data_year"),
        col("last_period").alias("last_data_year"),
        "conflict_count",
    )


def find_duplicate_drive_days(readings: DataFrame) -> DataFrame:
    """Find drive-days with multiple readings and list their source files."""
    return duplicates.find_duplicate_keys(
        with_data_year(readings), [YEAR_COLUMN], DRIVE_DAY_KEY_COLUMNS, "source_file"
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find groups of readings with the same drive-day and identical measures, which indicate a file ingested twice."""
    return with_totals(
        materialize(_group_identical_readings(readings)),
        [YEAR_COLUMN],
        few_groups=True,
        exact_group_count=count("*"),
    )


def compute_identity_diagnostics(readings: DataFrame) -> DataFrame:
    """Summarise disk id reuse, drive-day key collisions and exact duplicates per year."""
    reuse_summary = duplicates.summarize_key_reuse(
        with_data_year(readings), [YEAR_COLUMN], "disk_id", "model_code"
    ).toDF(
        YEAR_COLUMN,
        "distinct_disk_ids",
        "cross_model_disk_ids",
        "max_models_per_disk_id",
    )
    collision_summary = duplicates.summarize_duplicates(
        check_unique(with_data_year(readings), [YEAR_COLUMN, *DRIVE_DAY_KEY_COLUMNS]),
        [YEAR_COLUMN],
        [
            "collision_groups",
            "collision_rows",
            "collision_excess_rows",
            "largest_collision",
        ],
    )
    exact_duplicate_summary = duplicates.summarize_duplicates(
        _group_identical_readings(readings),
        [YEAR_COLUMN],
        ["exact_groups", "exact_rows", "exact_excess_rows", "largest_exact_group"],
    )
    return (
        reuse_summary.join(collision_summary, YEAR_COLUMN, "left")
        .join(exact_duplicate_summary, YEAR_COLUMN, "left")
        .fillna(0)
    )


def _group_identical_readings(readings: DataFrame) -> DataFrame:
    return duplicates.find_duplicate_rows(
        with_data_year(filter_identified_readings(readings)),
        [YEAR_COLUMN, *DRIVE_DAY_KEY_COLUMNS],
        MEASURES,
    )


def _union_populations(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Union readings and failures, each with a ``time`` and a ``population`` (the data year or ``FAILURE_POPULATION``)."""
    observed_at = col("observation_date").cast("timestamp_ntz")
    return readings.select(
        data_year().cast("string").alias("population"),
        *DRIVE_KEY_COLUMNS,
        observed_at.alias("time"),
    ).union(failures.select(lit(FAILURE_POPULATION), *DRIVE_KEY_COLUMNS, "failure_at"))
