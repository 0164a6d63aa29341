"""Export profiling reports as CSV for use without a cluster.

Each report is a table in a CSV store: a directory of files with a header row. All reports of a
profile are replaced in one commit and are read back with the schema they were written with.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from fleetmart.operators.sets import union_all
from fleetmart.plans.profiling import failures as labels
from fleetmart.plans.profiling import identity, missingness
from fleetmart.session import run_concurrently
from fleetmart.sources.store import TableStore
from fleetmart.sources.workspace import materialize

log = logging.getLogger(__name__)

LABEL_NULL_COUNTS = "failure_null_counts"
LABEL_COMBINATIONS = "failure_null_combinations"


def export_telemetry_profile(
    store: TableStore, readings: DataFrame, failures: DataFrame
) -> DataFrame:
    """Compute and export the ten telemetry reports, and return their ``describe_exports`` summary."""
    null_combinations = materialize(missingness.count_null_combinations(readings))
    report_builders = {
        "exact_duplicates": lambda: identity.find_duplicate_readings(readings),
        "pattern_failure_risk": lambda: missingness.compute_signature_risk(
            readings, failures
        ),
        "null_counts_by_column": lambda: missingness.derive_column_null_counts(
            null_combinations
        ),
        "null_patterns": lambda: missingness.rank_null_combinations(null_combinations),
        "model_null_patterns": lambda: missingness.rank_model_signatures(
            null_combinations
        ),
        "cohort_attribute_availability": lambda: missingness.derive_cohort_availability(
            null_combinations
        ),
        "cohort_pattern_coverage": lambda: missingness.compute_cohort_signature_coverage(
            null_combinations
        ),
        "top_disks": lambda: identity.find_top_disks_by_count(readings, failures),
        "disk_id_conflicts": lambda: identity.find_shared_disk_ids(readings),
        "daily_grain_duplicates": lambda: identity.find_duplicate_drive_days(readings),
    }
    _export_reports(store, report_builders)
    return describe_exports(store, report_builders)


def export_failure_profile(store: TableStore, failures: DataFrame) -> bool:
    """Export the two null reports for the failure labels, and return True if the labels have no nulls."""
    _export_reports(
        store,
        {
            LABEL_NULL_COUNTS: lambda: labels.count_label_nulls(failures),
            LABEL_COMBINATIONS: lambda: labels.count_label_null_combinations(failures),
        },
    )
    is_complete = (
        store.read(LABEL_COMBINATIONS).filter(col("null_column_count") > 0).isEmpty()
    )
    if is_complete:
        log.info("The failure labels are complete")
    else:
        log.warning(
            "The failure labels are incomplete; see the report %s", LABEL_NULL_COUNTS
        )
    return is_complete


def describe_exports(store: TableStore, report_names: Iterable[str]) -> DataFrame:
    """Read back each exported report and return its ``row_count`` and ``header``."""

    def describe_report(name: str) -> DataFrame:
        df = store.read(name)
        # Hash every column to force the reader to parse all fields and validate the full header.
        row_count = count_if(F.abs(F.hash("*").cast("bigint")) >= 0)
        header = lit(",".join(df.columns))
        return df.agg(
            lit(name).alias("report"),
            row_count.alias("row_count"),
            header.alias("header"),
        )

    return union_all(map(describe_report, report_names))


def _export_reports(
    store: TableStore, report_builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    write_tasks = [
        lambda name=name: store.stage(name, report_builders[name]())
        for name in report_builders
    ]
    store.commit(
        dict(zip(report_builders, run_concurrently(store.spark, *write_tasks)))
    )
