"""Data profiles of the failure labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, year

from fleetmart.functions.dates import format_hour
from fleetmart.operators import distributions
from fleetmart.operators.missingness import null_counts
from fleetmart.operators.null_patterns import count_patterns, describe_patterns
from fleetmart.plans.telemetry.clean import is_cohort
from fleetmart.plans.telemetry.star import with_failure_date

PROFILED_COLUMNS = ("disk_id", "model_code", "failure_date", "failure_at")


def count_label_nulls(failures: DataFrame) -> DataFrame:
    """Return the null count and percentage of each profiled column that has nulls."""
    return null_counts(with_failure_date(failures), [], PROFILED_COLUMNS).drop(
        "null_rank"
    )


def count_label_null_combinations(failures: DataFrame) -> DataFrame:
    """Count rows per combination of null columns."""
    return describe_patterns(
        count_patterns(with_failure_date(failures), [], PROFILED_COLUMNS),
        [],
        PROFILED_COLUMNS,
    )


def compute_value_distribution(failures: DataFrame) -> DataFrame:
    """Count the labels by disk, model, day and hour."""
    return distributions.category_distribution(
        _cast_to_strings(failures), PROFILED_COLUMNS
    )


def find_frequent_value_pairs(failures: DataFrame) -> DataFrame:
    """Find the most frequent value pairs for each pair of columns, such as one model failing on one day."""
    return distributions.cooccurrence(_cast_to_strings(failures), PROFILED_COLUMNS)


def count_daily_failures(failures: DataFrame) -> DataFrame:
    """Count failures per day, omitting days without failures."""
    return distributions.event_timeline(with_failure_date(failures), "failure_date")


def compute_cohort_label_coverage(failures: DataFrame) -> DataFrame:
    """Return the cohort's failure count, failed disk count and failure date range per year."""
    return (
        with_failure_date(failures.filter(is_cohort()))
        .groupBy(year("failure_date").alias("failure_year"))
        .agg(
            count("*").alias("failure_events"),
            count_distinct("disk_id").alias("failed_disks"),
            F.min("failure_date").alias("first_failure_date"),
            F.max("failure_date").alias("last_failure_date"),
        )
    )


def _cast_to_strings(failures: DataFrame) -> DataFrame:
    return with_failure_date(failures).select(
        col("disk_id").cast("string"),
        "model_code",
        col("failure_date").cast("string"),
        format_hour("failure_at").alias("failure_at"),
    )
