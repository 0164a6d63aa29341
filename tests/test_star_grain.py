"""Tests for detecting duplicate drive-days without shuffling one row per day."""

import re

from fleetmart.plans.telemetry import star
from tests.builders import day, make_dataframe, make_reading
from tests.comparison import get_physical_plan


def test_counts_duplicate_drive_days_exactly_without_shuffling_by_day(spark):
    rows_per_day = {offset: 1 + offset % 3 for offset in range(40)}
    rows = [
        make_reading(disk_id, day(n), r_5=1, n_5=1)
        for disk_id in (1, 2)
        for n in rows_per_day
        for _ in range(rows_per_day[n])
    ]
    readings_df = make_dataframe(spark, "smart_readings", rows)
    failures_df = make_dataframe(spark, "drive_failures", [])
    summary = star.summarise_drives(readings_df, failures_df)
    report = star.build_star_test_report(
        star.build_star_tables(readings_df, failures_df, summary), summary
    )
    assert not re.search(r"hashpartitioning\([^)]*\bday#", get_physical_plan(report))
    assert {
        (row.table_name, row.test): row.failures
        for row in report.collect()
        if row.failures
    } == {
        (star.DAILY_FACT, "duplicate_drive_day"): 52,
        (star.COHORT_DAILY_FACT, "duplicate_drive_day"): 52,
    }
