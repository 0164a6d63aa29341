"""Fleet reports: drive lifecycles, failure rates and active drive counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    date_format,
    expr,
    lit,
    trunc,
)

from fleetmart.functions.nulls import all_not_null
from fleetmart.functions.numeric import percent
from fleetmart.operators.checks import check_continuous_dates
from fleetmart.operators.distributions import approx_distinct_by_period
from fleetmart.operators.labels import failure_summary, observed_span
from fleetmart.plans.telemetry.star import with_failure_date
from fleetmart.schemas.telemetry import DRIVE_KEY_COLUMNS, DRIVE_DAY_KEY_COLUMNS


def filter_identified_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null drive key and observation date."""
    return readings.filter(all_not_null(DRIVE_DAY_KEY_COLUMNS))


def summarise_drive_lifecycles(clean: DataFrame, failures: DataFrame) -> DataFrame:
    """Summarise each drive's observation period and failures, including drives present in only one input."""
    observed_spans = observed_span(
        filter_identified_readings(clean), DRIVE_KEY_COLUMNS, "observation_date"
    )
    joined_df = observed_spans.join(
        failure_summary(_filter_identified_failures(failures), DRIVE_KEY_COLUMNS),
        list(DRIVE_KEY_COLUMNS),
        "full",
    )
    lifecycles = joined_df.fillna(0, ["observed_days", "failure_event_count"])
    return lifecycles.withColumn("multiple_failures", col("failure_event_count") > 1)


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps in each drive's daily time series."""
    return check_continuous_dates(
        filter_identified_readings(readings), "observation_date", DRIVE_KEY_COLUMNS
    )


def compute_failure_rates(clean: DataFrame, failures: DataFrame) -> DataFrame:
    """Compute exposure in drive-days, failure counts and the annualised failure rate per month and model.

    Each drive's observed days are aggregated into a monthly bitmask, so duplicates count once and
    only one row per drive and month is shuffled.
    """
    reading_days = filter_identified_readings(clean).select(
        trunc("observation_date", "month").alias("month_start"),
        *DRIVE_KEY_COLUMNS,
        expr("shiftleft(1L, dayofmonth(observation_date))").alias("day_bit"),
    )
    failure_events = _filter_identified_failures(failures).select(
        trunc("failure_date", "month").alias("month_start"),
        *DRIVE_KEY_COLUMNS,
        lit(0).cast("bigint").alias("day_bit"),
    )
    monthly_drive_stats = (
        reading_days.unionByName(failure_events)
        .groupBy("month_start", *DRIVE_KEY_COLUMNS)
        .agg(
            bit_count(bit_or("day_bit")).alias("days"),
            count_if(col("day_bit") == 0).alias("failures"),
        )
    )
    monthly_model_stats = monthly_drive_stats.groupBy("month_start", "model_code").agg(
        count_if(col("days") > 0).alias("active_drives"),
        F.sum("days").alias("drive_days"),
        F.sum("failures").alias("failure_count"),
        count_if(col("failures") > 0).alias("failed_drives"),
    )
    return monthly_model_stats.withColumn(
        "annualized_failure_percent", percent(col("failed_drives") * 365, "drive_days")
    )


def estimate_active_drives(readings: DataFrame) -> DataFrame:
    """Return reading counts and approximate distinct disk counts per model, by month and overall (``ALL``)."""
    readings_with_month = filter_identified_readings(readings).withColumn(
        "month", trunc("observation_date", "month")
    )
    return approx_distinct_by_period(
        readings_with_month, ["model_code"], "month", "disk_id"
    ).select(
        "model_code",
        coalesce(date_format("month", "yyyy-MM"), lit("ALL")).alias("period"),
        col("row_count").alias("reading_count"),
        col("estimate").alias("approx_disks"),
    )


def _filter_identified_failures(failures: DataFrame) -> DataFrame:
    return with_failure_date(
        failures.filter(all_not_null([*DRIVE_KEY_COLUMNS, "failure_at"]))
    )
