"""Model jobs. Each reads a directory of source tables and computes only the feature columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.plans.features.cohort import cohort_days, cohort_failures
from fleetmart.plans.features.queries import load_typed_fleet
from fleetmart.plans.features.spec import ALL_FEATURES, FeatureSpec
from fleetmart.plans.features.table import (
    ComputedFeatures,
    build_feature_table,
    estimate_feature_partitions,
)
from fleetmart.plans.telemetry.clean import is_cohort
from fleetmart.sources.store import TableStore
from fleetmart.sources.workspace import materialize


def _build_computed_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec
) -> ComputedFeatures:
    max_drive_days = load_typed_fleet(spark, data_dir)[0].filter(is_cohort()).count()
    return ComputedFeatures(
        *_load_cohort_days_and_failures(spark, data_dir, spec),
        spec,
        estimate_feature_partitions(spark, max_drive_days),
    )


def _build_features(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> DataFrame:
    return build_feature_table(
        *_load_cohort_days_and_failures(spark, data_dir, spec), spec
    )


def _load_cohort_days_and_failures(
    spark: SparkSession, data_dir: str, spec: FeatureSpec
) -> tuple[DataFrame, DataFrame]:
    readings, failures = load_typed_fleet(spark, data_dir)
    return cohort_days(readings, spec.measures()), cohort_failures(failures)
