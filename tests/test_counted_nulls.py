"""Tests for null reports derived from pre-aggregated null combination counts."""

from fleetmart.plans.profiling import missingness
from fleetmart.sources.workspace import materialize
from tests.builders import day, make_dataframe, make_reading
from tests.comparison import assert_same_table


def test_reports_from_null_combinations_match_direct_computation(spark):
    rows = [make_reading(disk, day(0), r_5=1, n_5=2) for disk in (1, 2, 3, None)]
    rows += [
        make_reading(1, day(400), "mc1", r_5=1),
        make_reading(2, day(0), "MA1", r_9=0),
        make_reading(3, day(0), None, n_12=4),
    ]
    readings = materialize(make_dataframe(spark, "smart_readings", rows))
    counts = materialize(missingness.count_null_combinations(readings))
    assert_same_table(
        missingness.derive_column_null_counts(counts).toArrow(),
        missingness.count_column_nulls(readings).toArrow(),
    )
    assert_same_table(
        missingness.derive_cohort_availability(counts).toArrow(),
        missingness.compute_cohort_availability(readings).toArrow(),
    )
