"""Profiling queries, each run against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.operators import statistics
from fleetmart.operators.labels import target_name
from fleetmart.operators.risk import largest_deviations
from fleetmart.plans.profiling import export, failures, identity, measures, missingness
from fleetmart.plans.profiling.missingness import YEAR_COLUMN, with_data_year
from fleetmart.plans.telemetry.clean import is_cohort
from fleetmart.schemas.telemetry import DRIVE_DAY_KEY_COLUMNS, MEASURES, RECORD_KEY
from fleetmart.sources.csv_files import CSV_REPORT_FORMAT
from fleetmart.sources.relations import read_table
from fleetmart.sources.store import TableStore
from fleetmart.sources.workspace import materialize


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the telemetry columns by null count, per year."""
    return missingness.count_column_nulls(_load_readings(spark, data_dir))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings for each distinct combination of null columns, per year."""
    return missingness.rank_null_combinations(
        _load_null_combination_counts(spark, data_dir)
    )


def null_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by year and number of null columns."""
    return missingness.compute_null_count_distribution(
        _load_null_combination_counts(spark, data_dir)
    )


def null_structure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise typical null counts, empty readings and partially null measure pairs, per year."""
    return missingness.summarise_null_structure(
        _load_null_combination_counts(spark, data_dir)
    )


def pattern_overlap_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's data whose null combination also occurs in the other year."""
    return missingness.compute_overlap_between_years(
        _load_null_combination_counts(spark, data_dir)
    )


def model_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's ten most frequent null signatures and how specific they are to that model."""
    return missingness.rank_model_signatures(
        materialize(_load_null_combination_counts(spark, data_dir))
    )


def dominant_pattern_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model's dominant signature is specific to it, stable across years, and shared with MC1."""
    return missingness.compute_signature_stability(
        materialize(model_null_patterns(spark, data_dir))
    )


def cohort_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the MC1 null signatures per year and report the number needed to cover 90 percent of the rows."""
    cohort = _load_readings(spark, data_dir).filter(is_cohort())
    return missingness.compute_cohort_signature_coverage(
        materialize(missingness.count_null_combinations(cohort))
    )


def cohort_attribute_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which attributes are populated for MC1 drives and which only for other models."""
    return missingness.compute_cohort_availability(_load_readings(spark, data_dir))


def attribute_retention_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each attribute a policy based on its availability: drop everywhere, drop for MC1, or keep."""
    return missingness.derive_attribute_retention_policy(
        _load_readings(spark, data_dir)
    )


def failure_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label MC1 readings that have complete follow-up by whether a failure occurs within 30 days."""
    labelled_readings = missingness.label_failure_within_horizon(
        _load_readings(spark, data_dir), _load_failures(spark, data_dir)
    )
    return labelled_readings.select(
        *RECORD_KEY,
        YEAR_COLUMN,
        *DRIVE_DAY_KEY_COLUMNS,
        target_name(missingness.HORIZON_DAYS),
    )


def pattern_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the failure rates of the most frequent MC1 null signatures with the yearly baseline."""
    return missingness.compute_signature_risk(
        _load_readings(spark, data_dir), _load_failures(spark, data_dir)
    )


def top_risk_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant MC1 signature and the fifteen whose failure rates deviate most from the baseline."""
    return largest_deviations(pattern_failure_risk(spark, data_dir), [YEAR_COLUMN])


def missingness_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MC1 failure rate when each measure is missing and when it is present."""
    return missingness.compute_missing_measure_risk(
        _load_readings(spark, data_dir), _load_failures(spark, data_dir)
    )


def measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure per year: counts, range, mean and dispersion."""
    return statistics.univariate_stats(
        with_data_year(_load_readings(spark, data_dir)), [YEAR_COLUMN], MEASURES
    )


def measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure per year."""
    return statistics.box_plot_stats(
        with_data_year(_load_readings(spark, data_dir)), [YEAR_COLUMN], MEASURES
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bucket histogram for each measure per year."""
    return statistics.histogram(
        with_data_year(_load_readings(spark, data_dir)), [YEAR_COLUMN], MEASURES
    )


def raw_normalized_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each attribute's normalised value on its raw value, per year."""
    return measures.regress_normalised_on_raw(_load_readings(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the raw MC1 measures to find redundant predictors."""
    return measures.compute_cohort_correlations(_load_readings(spark, data_dir))


def measure_pair_statistics(
    spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None
) -> DataFrame:
    """Compute the covariance, correlation and regression line per year for a pair of measures, or all pairs by default."""
    return measures.compute_measure_pair_stats(_load_readings(spark, data_dir), pair)


def raw_normalized_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish monotonic from linear dependence between each model's raw and normalised values."""
    return measures.compute_dependence_by_model(_load_readings(spark, data_dir))


def measure_pair_sample(
    spark: SparkSession, data_dir: str, pair: tuple[str, str] = ("r_9", "r_5")
) -> DataFrame:
    """Draw a small deterministic sample of two measures for a scatter plot."""
    return statistics.sample_pairs(
        with_data_year(_load_readings(spark, data_dir)), [YEAR_COLUMN], RECORD_KEY, pair
    )


def model_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of readings and failures by drive model."""
    return identity.compute_model_distribution(
        _load_readings(spark, data_dir), _load_failures(spark, data_dir)
    )


def top_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top disk ids by reading count per year and by failure label count."""
    return identity.find_top_disks_by_count(
        _load_readings(spark, data_dir), _load_failures(spark, data_dir)
    )


def disk_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the disk ids that appear under multiple models."""
    return identity.find_shared_disk_ids(_load_readings(spark, data_dir))


def daily_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every drive-day that has more than one reading."""
    return identity.find_duplicate_drive_days(_load_readings(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are exact duplicates, excluding those that only share a drive-day key."""
    return identity.find_duplicate_readings(_load_readings(spark, data_dir))


def duplicate_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise disk id reuse, drive-day key collisions and exact duplicates per year."""
    return identity.compute_identity_diagnostics(_load_readings(spark, data_dir))


def failure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which years and dates the MC1 failure labels cover."""
    return failures.compute_cohort_label_coverage(_load_failures(spark, data_dir))


def failure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures per day, in date order."""
    return failures.count_daily_failures(_load_failures(spark, data_dir))


def failure_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failure labels by disk, model, day and hour."""
    return failures.compute_value_distribution(_load_failures(spark, data_dir))


def failure_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent value pairs among the failure labels."""
    return failures.find_frequent_value_pairs(_load_failures(spark, data_dir))


def telemetry_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten telemetry reports as CSV and return each report's size and header."""
    export_store = TableStore.scratch(spark, CSV_REPORT_FORMAT)
    return export.export_telemetry_profile(
        export_store, _load_readings(spark, data_dir), _load_failures(spark, data_dir)
    )


def failure_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the failure labels' null reports as CSV and return the exported null combinations."""
    export_store = TableStore.scratch(spark, CSV_REPORT_FORMAT)
    export.export_failure_profile(export_store, _load_failures(spark, data_dir))
    return export_store.read(export.LABEL_COMBINATIONS)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "smart_readings")


def _load_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drive_failures")


def _load_null_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return missingness.count_null_combinations(_load_readings(spark, data_dir))
