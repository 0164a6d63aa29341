"""Tests for features computed on demand, without materializing the full table."""

from pyspark.sql.functions import col

from fleetmart.plans.features.cohort import cohort_days, cohort_failures
from fleetmart.plans.features.spec import FeatureSpec
from fleetmart.plans.features.table import ComputedFeatures, build_feature_table
from tests.builders import day, failure, make_dataframe, make_reading
from tests.comparison import assert_same_table


def test_selected_columns_and_summaries_match_full_table(spark):
    spec = FeatureSpec(attributes=(5, 9), windows=(3,))
    rows = [
        make_reading(disk, day(n), r_5=n * disk if n % 4 else None, r_9=n, n_9=1)
        for disk in (1, 2)
        for n in range(45)
    ]
    days = cohort_days(make_dataframe(spark, "smart_readings", rows), spec.measures())
    failures = cohort_failures(
        make_dataframe(spark, "drive_failures", [failure(2, day(35))])
    )
    columns = [
        "ssd_key",
        "observation_date",
        "r_5",
        "r_5_mean_shift_3d",
        "n_9_count_3d",
        spec.target,
    ]
    expected = build_feature_table(days, failures, spec).select(columns)
    computed = ComputedFeatures(days, failures, spec, 2)
    assert_same_table(computed.select(*columns).toArrow(), expected.toArrow())

    has_label = col(spec.target).isNotNull()
    result = computed.summarise(
        day(20),
        has_label,
        lambda batch: batch.select(columns),
        expected.schema.simpleString(),
    )
    assert_same_table(
        result.toArrow(),
        expected.filter(has_label & (col("observation_date") <= day(20))).toArrow(),
    )
