"""Tests for rolling features and labels against pure-Python reference implementations."""

import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, datediff, lit

from fleetmart.operators import labels
from fleetmart.operators.windows import (
    feature_family,
    latest_features,
    rolling_features,
    rolling_features_of_readings,
)
from fleetmart.schemas.telemetry import RECORD_KEY
from tests.builders import day, make_dataframe, make_reading
from tests.comparison import collect_row_counts

MEASURES = ["r_5", "n_5"]
DATE_COLUMN = "observation_date"


def reference_features(rows: list[dict], windows) -> dict[int, dict]:
    rows_by_disk = defaultdict(list)
    for row in rows:
        rows_by_disk[row["disk_id"]].append(row)
    expected = defaultdict(dict)
    for row in rows:
        for measure in MEASURES:
            age_value_pairs = [
                ((row[DATE_COLUMN] - other[DATE_COLUMN]).days, other[measure])
                for other in rows_by_disk[row["disk_id"]]
                if other.get(measure) is not None
            ]
            for window_days in windows:
                current_values, previous_values = (
                    [
                        Fraction(value)
                        for age, value in age_value_pairs
                        if age // window_days == lag
                    ]
                    for lag in (0, 1)
                )
                current_mean, previous_mean = (
                    sum(values) / len(values) if values else None
                    for values in (current_values, previous_values)
                )
                expected[row["source_row"]] |= {
                    f"{measure}_mean_{window_days}d": (
                        float(current_mean) if current_values else None
                    ),
                    f"{measure}_count_{window_days}d": len(current_values),
                    f"{measure}_prev_count_{window_days}d": len(previous_values),
                    f"{measure}_mean_valid_{window_days}d": int(bool(current_values)),
                    f"{measure}_mean_shift_{window_days}d": (
                        float(current_mean - previous_mean)
                        if current_values and previous_values
                        else None
                    ),
                    f"{measure}_mean_shift_valid_{window_days}d": int(
                        bool(current_values and previous_values)
                    ),
                }
    return expected


def assert_features(result_df, rows: list[dict], windows) -> None:
    expected = reference_features(rows, windows)
    actual = result_df.toArrow().to_pylist()
    assert sorted(row["source_row"] for row in actual) == sorted(expected)
    for row in actual:
        for name, value in expected[row["source_row"]].items():
            assert row[name] == (
                None if value is None else pytest.approx(value, rel=1e-12, abs=1e-12)
            ), name


@pytest.fixture(scope="module")
def days() -> list[dict]:
    """Return daily readings with dense, sparse, all-null and single-day series, plus large, near-constant counters."""
    rng = random.Random(3)
    values = [None, 0, 1, 36.25, -4, 0.000001, 1000]
    rows = [
        make_reading(
            disk_id, day(offset), r_5=rng.choice(values), n_5=rng.choice(values)
        )
        for disk_id, num_days in enumerate([200, 120, 30, 8, 1, 1])
        for offset in rng.sample(range(-100, 100), num_days)
    ]
    rows += [make_reading(10, day(offset)) for offset in range(10)]
    rows += [
        make_reading(11, day(offset), r_5=1 if offset else Decimal("9e31"), n_5=1)
        for offset in range(70)
    ]
    for disk_id, baseline in enumerate([2**48, 10**20, 9 * 10**31], start=20):
        rows += [
            make_reading(
                disk_id,
                day(n),
                r_5=baseline + (n == 59),
                n_5=f"-{baseline - n % 3}.{n:06d}",
            )
            for n in range(60)
        ]
    return rows + [
        make_reading(12, day(-age), r_5=age)
        for age in (0, 6, 7, 13, 14, 27, 28, 29, 30, 59, 60, 120, 179)
    ]


@pytest.mark.parametrize("windows", [(7, 14, 30), (1, 3)])
def test_rolling_features_match_reference(spark, days, windows):
    readings_df = make_dataframe(spark, "smart_readings", days).select(
        "source_row", "disk_id", DATE_COLUMN, *MEASURES
    )
    assert_features(
        rolling_features(readings_df, ["disk_id"], DATE_COLUMN, MEASURES, windows),
        days,
        windows,
    )


def test_rolling_features_include_all_same_day_readings(spark, days):
    readings = days + [
        make_reading(3, day(i % 3), r_5=i, n_5=i % 2 or None) for i in range(400)
    ]
    readings += [
        make_reading(30, day(i % 2 * 7), r_5=2**48 + (i % 5 == 0)) for i in range(603)
    ]
    readings_df = make_dataframe(spark, "smart_readings", readings).select(
        *RECORD_KEY, "disk_id", DATE_COLUMN, *MEASURES
    )
    assert_features(
        rolling_features_of_readings(
            readings_df, ["disk_id"], DATE_COLUMN, MEASURES, (7, 30), RECORD_KEY
        ),
        readings,
        (7, 30),
    )


def test_latest_features_match_reference(spark, days):
    readings_df = make_dataframe(spark, "smart_readings", days).withColumn(
        "age", datediff(lit(day(59)), DATE_COLUMN)
    )
    expected = reference_features(days, (7, 30))
    expected_by_disk = {
        row["disk_id"]: expected[row["source_row"]]
        for row in days
        if row[DATE_COLUMN] == day(59)
    }
    result_df = latest_features(
        readings_df.filter(col("disk_id").isin(*expected_by_disk)),
        ["disk_id"],
        "age",
        "r_5",
        (7, 30),
    )
    feature_names = feature_family("r_5", (7, 30))[1:]
    assert {
        row.disk_id: [row[name] for name in feature_names]
        for row in result_df.collect()
    } == {
        disk_id: pytest.approx([features[name] for name in feature_names], rel=1e-12)
        for disk_id, features in expected_by_disk.items()
    }


def test_labels_at_horizon_boundaries(spark):
    # Each case is (failure offsets, last observation offset, expected status, expected target).
    # Offsets are in days from the labelled date.
    cases = [
        ([-1], 40, "POST_FAILURE", None),
        ([0, 5], 40, "SAME_DAY_FAILURE", None),
        ([1], 0, "POSITIVE", 1),
        ([30, 30], 0, "POSITIVE", 1),
        ([31], 30, "NEGATIVE", 0),
        ([40], 10, "CENSORED", None),
        ([], 29, "CENSORED", None),
        ([None], 30, "NEGATIVE", 0),
    ]
    observations = {
        (drive, day(offset))
        for drive, (_, last_offset, *_) in enumerate(cases)
        for offset in (0, last_offset)
    }
    failures = [
        (drive, None if offset is None else day(offset))
        for drive, (failure_offsets, *_) in enumerate(cases)
        for offset in failure_offsets
    ]
    labelled_df = labels.horizon_labels(
        spark.createDataFrame(sorted(observations), "drive int, day date"),
        spark.createDataFrame(failures, "drive int, failure_date date"),
        ["drive"],
        "day",
        30,
    )
    assert collect_row_counts(
        labelled_df.filter(col("day") == day(0)), "drive", "label_status", "target_30d"
    ) == {
        (drive, status, target): 1 for drive, (_, _, status, target) in enumerate(cases)
    }


@pytest.mark.parametrize("horizon", [1, 30, 100])
def test_flags_failures_within_horizon_without_duplicating_rows(spark, horizon):
    # Include dates around the Unix epoch, where day numbers change sign.
    offsets = [*range(-120, 140), *range(-18_000, -17_850)]
    observations = [
        (drive, day(offset)) for drive in (1, 2, None) for offset in offsets
    ]
    failures = [(1, day(offset)) for offset in (0, 0, 10, 130, -17_890)] + [
        (None, day(5)),
        (2, None),
    ]
    flagged_df = labels.event_within_horizon(
        spark.createDataFrame(observations, "drive int, day date"),
        spark.createDataFrame(failures, "drive int, failure_date date"),
        ["drive"],
        "day",
        horizon,
    )
    assert collect_row_counts(flagged_df) == {
        (
            drive,
            observation_date,
            int(
                drive == 1
                and any(
                    0 < (failure_date - observation_date).days <= horizon
                    for failed_drive, failure_date in failures
                    if failed_drive == 1
                )
            ),
        ): 1
        for drive, observation_date in observations
    }
