"""Trip cleaning: drop invalid rows, deduplicate, and add a duration and a deterministic ID."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    count_if,
    create_map,
    explode,
    isnan,
    lit,
    md5,
    when,
)

from fleetmart.functions.dates import minutes_between
from fleetmart.functions.nulls import all_not_null
from fleetmart.operators.checks import (
    count_failures,
    count_key_failures,
    build_test_report,
)
from fleetmart.operators.ranking import dedupe_first
from fleetmart.schemas.trips import (
    DROPOFF_TIME_COLUMN,
    PICKUP_TIME_COLUMN,
    TRIP_FIELDS,
    TRIP_NATURAL_KEY,
    TRIP_LINEAGE,
)
from fleetmart.sources.store import DatePartitioning, Snapshot, TableStore

CLEAN_TRIPS = "clean_trips"
BY_PICKUP_MONTH = DatePartitioning(PICKUP_TIME_COLUMN)


def filter_valid_trips(raw_df: DataFrame) -> DataFrame:
    """Return rows that pass all validation rules. The predicates are pushed down to the Parquet scan."""
    return raw_df.filter(reduce(and_, _validation_rules().values()))


def trip_id() -> Column:
    """Return the MD5 hash of the natural key, treating nulls as empty strings."""
    # Adding zero normalises -0.0 to 0.0; they are numerically equal but cast to different strings.
    key_cols = [
        F.col(name) + 0.0 if TRIP_FIELDS[name] == "double" else F.col(name)
        for name in TRIP_NATURAL_KEY
    ]
    return md5(array_join(array(*(col.cast("string") for col in key_cols)), "|", ""))


def clean_trips(raw_df: DataFrame) -> DataFrame:
    """Deduplicate valid trips, keeping the earliest load. The remaining columns break ties deterministically."""
    tiebreakers = [
        name
        for name in (*TRIP_FIELDS, *TRIP_LINEAGE)
        if name not in (*TRIP_NATURAL_KEY, "_loaded_at")
    ]
    deduped_df = dedupe_first(
        filter_valid_trips(raw_df),
        TRIP_NATURAL_KEY,
        [asc_nulls_last(name) for name in ("_loaded_at", *tiebreakers)],
    )
    return deduped_df.select(
        *TRIP_FIELDS,
        minutes_between(PICKUP_TIME_COLUMN, DROPOFF_TIME_COLUMN).alias(
            "trip_duration_minutes"
        ),
        trip_id().alias("trip_id"),
        *TRIP_LINEAGE,
    )


def stage_clean_trips(store: TableStore, raw_df: DataFrame) -> Snapshot:
    """Stage clean trips by pickup month, repartitioning first because deduplication shuffles the rows."""
    return store.stage(
        CLEAN_TRIPS,
        BY_PICKUP_MONTH.gather(clean_trips(raw_df)),
        periods=BY_PICKUP_MONTH,
    )


def build_clean_test_report(clean_df: DataFrame) -> DataFrame:
    """Test that ``trip_id`` is unique and non-null, and that pickup and dropoff times are non-null."""
    null_tests = {
        f"null_{name}": count_if(F.col(name).isNull())
        for name in (PICKUP_TIME_COLUMN, DROPOFF_TIME_COLUMN)
    }
    key_failures_df = count_key_failures({CLEAN_TRIPS: clean_df.select("trip_id")})
    return build_test_report(
        [key_failures_df, count_failures(CLEAN_TRIPS, clean_df, null_tests)]
    )


def count_cleaning_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count raw rows by source period and outcome: KEPT, REPEATED or the rejection reason.

    Duplicates are counted as valid rows minus kept rows, which avoids assigning them row numbers.
    """
    period_cols = [
        F.col("_source_year").alias("source_year"),
        F.col("_source_month").alias("source_month"),
    ]
    reject_reasons = [
        when(~is_valid.eqNullSafe(True), reason)
        for reason, is_valid in _validation_rules().items()
    ]
    outcomes_df = raw_df.select(
        *period_cols,
        coalesce(*reject_reasons, lit("REPEATED")).alias("outcome"),
        lit(1).alias("rows"),
    )
    count_deltas = create_map(lit("KEPT"), lit(1), lit("REPEATED"), lit(-1))
    adjustments_df = clean_trips(raw_df).select(
        *period_cols, explode(count_deltas).alias("outcome", "rows")
    )
    counts_df = (
        outcomes_df.union(adjustments_df)
        .groupBy("source_year", "source_month", "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts_df.filter(F.col("row_count") > 0)


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by rejection reason in order of precedence."""

    def is_non_negative(name: str) -> Column:
        return (F.col(name) >= 0) & ~isnan(name)

    return {
        "MISSING_TIME": all_not_null([PICKUP_TIME_COLUMN, DROPOFF_TIME_COLUMN]),
        "NEGATIVE_DURATION": F.col(DROPOFF_TIME_COLUMN) >= F.col(PICKUP_TIME_COLUMN),
        "BAD_DISTANCE": is_non_negative("trip_distance"),
        "BAD_FARE": is_non_negative("fare_amount"),
        "BAD_TOTAL": is_non_negative("total_amount"),
    }
