"""Profiles of missing telemetry values per data year and their association with drive failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from fleetmart.functions.records import join_sorted_array
from fleetmart.operators import missingness, null_patterns, risk
from fleetmart.operators.labels import (
    filter_complete_followup,
    event_within_horizon,
    target_name,
)
from fleetmart.plans.telemetry.clean import is_cohort
from fleetmart.plans.telemetry.star import with_failure_date
from fleetmart.plans.telemetry.typed import data_year
from fleetmart.schemas.telemetry import (
    ATTRIBUTES,
    COHORT_MODEL,
    COVERED_YEARS,
    DRIVE_KEY_COLUMNS,
    get_measure_columns,
    get_measure_pairs,
)

YEAR_COLUMN = "data_year"
HORIZON_DAYS = 30
# A signature lists a row's null measures; a combination also includes the two drive key columns.
SIGNATURE_COLUMNS = get_measure_columns(ATTRIBUTES, "rn")
COMBINATION_COLUMNS = (*DRIVE_KEY_COLUMNS, *SIGNATURE_COLUMNS)
# Typical numbers of null columns per reading for the fleet's models.
USUAL_NULL_COUNTS = (60, 62, 64, 66)
NULL_MODEL_PLACEHOLDER = "<NULL_MODEL>"


def with_data_year(readings: DataFrame) -> DataFrame:
    return readings.withColumn(YEAR_COLUMN, data_year())


def count_column_nulls(readings: DataFrame) -> DataFrame:
    """Rank columns by null count per year."""
    return missingness.null_counts(
        with_data_year(readings), [YEAR_COLUMN], COMBINATION_COLUMNS
    )


def compute_cohort_availability(readings: DataFrame) -> DataFrame:
    """Report which attributes are populated for the cohort and which only for other models."""
    return missingness.pair_availability(
        with_data_year(readings),
        [YEAR_COLUMN],
        get_measure_pairs(ATTRIBUTES),
        is_cohort(),
    )


def derive_attribute_retention_policy(readings: DataFrame) -> DataFrame:
    """Assign each attribute a policy based on its availability: drop everywhere, drop for the cohort, or keep."""
    policy = (
        when(col("reported_by_cohort"), "KEEP")
        .when(col("reported"), "DROP_FOR_MC1")
        .otherwise("DROP_EVERYWHERE")
    )
    return missingness.absent_attributes(
        with_data_year(readings),
        YEAR_COLUMN,
        get_measure_pairs(ATTRIBUTES),
        is_cohort(),
    ).select(
        "attribute_id",
        join_sorted_array("absent_periods").alias("absent_years"),
        join_sorted_array("cohort_absent_periods").alias("mc1_absent_years"),
        policy.alias("policy"),
    )


def count_null_combinations(readings: DataFrame) -> DataFrame:
    """Count rows per year, model and null combination in a single pass that all pattern reports build on."""
    return null_patterns.count_patterns(
        with_data_year(readings), [YEAR_COLUMN, "model_code"], COMBINATION_COLUMNS
    )


def derive_column_null_counts(counts: DataFrame) -> DataFrame:
    """Derive the ``count_column_nulls`` result from combination counts without rescanning the readings."""
    return missingness.null_counts(
        _expand_null_flags(counts), [YEAR_COLUMN], COMBINATION_COLUMNS, "row_count"
    )


def derive_cohort_availability(counts: DataFrame) -> DataFrame:
    """Derive the ``compute_cohort_availability`` result from combination counts."""
    return missingness.pair_availability(
        _expand_null_flags(counts),
        [YEAR_COLUMN],
        get_measure_pairs(ATTRIBUTES),
        col("cohort"),
        "row_count",
    )


def rank_null_combinations(counts: DataFrame) -> DataFrame:
    """Rank all combinations of null columns by row count per year."""
    return null_patterns.rank_patterns(
        _reaggregate_counts(counts), [YEAR_COLUMN], COMBINATION_COLUMNS
    )


def compute_null_count_distribution(counts: DataFrame) -> DataFrame:
    """Count readings by year and number of null columns."""
    return null_patterns.null_count_distribution(
        _reaggregate_counts(counts), [YEAR_COLUMN]
    )


def compute_overlap_between_years(counts: DataFrame) -> DataFrame:
    """Compute the share of each covered year's data whose null combination also occurs in the other year."""
    return null_patterns.pattern_overlap(
        _reaggregate_counts(counts), YEAR_COLUMN, COVERED_YEARS
    )


def summarise_null_structure(counts: DataFrame) -> DataFrame:
    """Summarise the concentration of null counts and the null mismatches between raw and normalised values."""
    return null_patterns.null_structure(
        _reaggregate_counts(counts),
        [YEAR_COLUMN],
        COMBINATION_COLUMNS,
        get_measure_pairs(ATTRIBUTES),
        USUAL_NULL_COUNTS,
    )


def rank_model_signatures(counts: DataFrame) -> DataFrame:
    """Return each model's ten most frequent null signatures."""
    signatures = _reaggregate_counts(
        counts.fillna(NULL_MODEL_PLACEHOLDER, "model_code"),
        "model_code",
        flags=_signature_null_flags(),
    )
    return null_patterns.group_null_patterns(
        signatures, YEAR_COLUMN, "model_code", SIGNATURE_COLUMNS
    )


def compute_signature_stability(signatures: DataFrame) -> DataFrame:
    """Report whether each model's dominant signature is specific to it, stable across years, and shared with the cohort.

    ``signatures`` is the output of ``rank_model_signatures``.
    """
    return null_patterns.dominant_patterns(
        signatures, YEAR_COLUMN, "model_code", COHORT_MODEL
    ).withColumnsRenamed(
        {
            "changed": "changed_since_previous_year",
            "focus_pattern_rows": "mc1_pattern_rows",
        }
    )


def compute_cohort_signature_coverage(counts: DataFrame) -> DataFrame:
    """Return the cohort's top 100 signatures and the number needed to cover 90 percent of its rows."""
    signatures = _reaggregate_counts(
        counts.filter(is_cohort()), flags=_signature_null_flags()
    )
    return null_patterns.pattern_coverage(
        signatures, [YEAR_COLUMN], SIGNATURE_COLUMNS
    ).withColumnsRenamed(
        {
            "group_rows": "mc1_rows",
            "group_percent": "mc1_percent",
            "cumulative_percent": "cumulative_mc1_percent",
            "patterns_for_goal": "patterns_for_90",
        }
    )


def label_failure_within_horizon(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Label cohort readings that have complete follow-up by whether a failure occurs within the horizon.

    Unlike the feature table's label, this one counts every failure and applies no censoring.
    """
    failure_events = with_failure_date(failures.filter(is_cohort()))
    same_year_readings = with_data_year(readings).filter(
        is_cohort() & (year("observation_date") == col(YEAR_COLUMN))
    )
    eligible_readings = filter_complete_followup(
        same_year_readings, failure_events, "observation_date", HORIZON_DAYS
    )
    return event_within_horizon(
        eligible_readings, failure_events, ["disk_id"], "observation_date", HORIZON_DAYS
    )


def compute_signature_risk(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Compare the failure rates of the cohort's top 100 signatures with the yearly baseline."""
    # Only nullness matters, so use boolean markers to avoid copying a hundred wide decimals in every join.
    presence_exprs = (
        f"if({name} IS NULL, NULL, true) AS {name}" for name in SIGNATURE_COLUMNS
    )
    measure_presence = readings.selectExpr(
        *DRIVE_KEY_COLUMNS, "observation_date", "source_date", *presence_exprs
    )
    return risk.pattern_risk(
        label_failure_within_horizon(measure_presence, failures),
        [YEAR_COLUMN],
        SIGNATURE_COLUMNS,
        target_name(HORIZON_DAYS),
    )


def compute_missing_measure_risk(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Compare the cohort's failure rate when each measure is missing and when it is present."""
    return risk.missingness_risk(
        label_failure_within_horizon(readings, failures),
        [YEAR_COLUMN],
        SIGNATURE_COLUMNS,
        target_name(HORIZON_DAYS),
    )


def _expand_null_flags(counts: DataFrame) -> DataFrame:
    """Expand each combination's ``null_flags`` into columns with the same null pattern as its readings."""
    column_exprs = (
        f"nullif(null_flags[{index}], true) AS {name}"
        for index, name in enumerate(COMBINATION_COLUMNS)
    )
    return counts.withColumn("cohort", is_cohort()).selectExpr(
        YEAR_COLUMN, "cohort", "row_count", *column_exprs
    )


def _signature_null_flags() -> Column:
    return F.slice(
        "null_flags", len(DRIVE_KEY_COLUMNS) + 1, len(SIGNATURE_COLUMNS)
    ).alias("null_flags")


def _reaggregate_counts(
    counts: DataFrame, *group_keys: str, flags: Column | str = "null_flags"
) -> DataFrame:
    return counts.groupBy(YEAR_COLUMN, *group_keys, flags).agg(
        F.sum("row_count").alias("row_count")
    )
