"""Tests for the physical plan properties that keep jobs efficient on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from fleetmart.catalog import QUERIES
from fleetmart.operators import statistics
from fleetmart.operators.labels import event_within_horizon
from fleetmart.plans.features.cohort import cohort_days, cohort_failures
from fleetmart.plans.features.queries import load_typed_fleet
from fleetmart.plans.features.spec import REALLOCATED_SECTORS_SPEC
from fleetmart.plans.features.table import build_feature_table
from fleetmart.plans.telemetry import clean, star
from fleetmart.plans.trips.clean import clean_trips
from fleetmart.session import apply_sql_defaults
from fleetmart.sources.relations import read_table
from tests.comparison import get_physical_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = apply_sql_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_daily_fact_requires_no_shuffle(large, data_dir):
    assert "Exchange" not in get_physical_plan(
        star.build_daily_fact(
            clean.clean_readings(read_table(large, data_dir, "smart_readings"))
        )
    )


def test_excludes_duplicate_drive_days_without_shuffling_measures(spark, data_dir):
    readings_df, failures_df = load_typed_fleet(spark, data_dir)
    drive_days_df = cohort_days(readings_df)
    assert not re.search("hashpartitioning|Sort", get_physical_plan(drive_days_df))
    plan = get_physical_plan(
        build_feature_table(
            drive_days_df, cohort_failures(failures_df), REALLOCATED_SECTORS_SPEC
        )
    )
    # Expect one shuffle for the drive-days and one for the failures.
    assert plan.count("hashpartitioning") == 2


def test_clean_trips_pushes_down_filters_and_deduplicates_before_shuffle(
    large, data_dir
):
    pre_shuffle_plan = get_physical_plan(
        clean_trips(read_table(large, data_dir, "taxi_trips"))
    ).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)
    assert (
        "GreaterThanOrEqual(fare_amount,0.0)" in pre_shuffle_plan
        and "Exchange" not in pre_shuffle_plan
    )


def test_narrow_report_prunes_unused_columns(large, data_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(QUERIES["reporting_gaps"](large, data_dir)),
    )
    assert schemas == ["disk_id:bigint,observation_date:date,model_code:string"]


@pytest.fixture
def unstored(monkeypatch):
    """Disable materialization so that intermediate passes appear in a statistics query's plan."""
    monkeypatch.setattr(statistics, "materialize", lambda df: df)


@pytest.mark.parametrize(
    "name",
    [
        "daily_grain_duplicates",
        "exact_duplicates",
        "disk_id_conflicts",
        "measure_histograms",
    ],
)
def test_yearly_totals_use_broadcast_join(large, data_dir, name):
    plan = get_physical_plan(QUERIES[name](large, data_dir))
    assert "BroadcastHashJoin" in plan and not re.search(
        "SortMergeJoin|ShuffledHashJoin", plan
    )


def test_histogram_does_not_group_by_value(large, data_dir, unstored):
    assert not re.search(
        r"keys?=\[[^]]*value#",
        get_physical_plan(QUERIES["measure_histograms"](large, data_dir)),
    )


def test_correlations_scan_once_without_exploding_rows(large, data_dir):
    plan = get_physical_plan(QUERIES["measure_correlations"](large, data_dir))
    assert "Generate" not in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["measure_statistics", "null_counts_by_column", "cohort_attribute_availability"],
)
def test_profile_scans_each_measure_once_and_runs_in_jvm(
    large, data_dir, unstored, name
):
    plan = get_physical_plan(QUERIES[name](large, data_dir))
    scanned_columns = re.findall(r"\b([rn]_\d+):decimal", plan)
    assert len(scanned_columns) == len(set(scanned_columns)) == 102
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_skew_join_splits_hot_key_when_lookup_is_not_broadcast(large):
    session = apply_sql_defaults(large.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    drive_days_df = session.range(90_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS drive", "DATE '2019-01-01' AS day"
    )
    failures_df = session.sql("SELECT 0L AS drive, DATE '2019-01-09' AS failure_date")
    totals_df = event_within_horizon(
        drive_days_df, failures_df, ["drive"], "day", 30
    ).agg(F.sum("target_30d"), F.max("id"))
    assert totals_df.collect()[0][0] == 30_000 and "skew=true" in get_physical_plan(
        totals_df
    )
