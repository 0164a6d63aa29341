"""End-to-end pipeline from the raw tables to the star schema, with data tests for each layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, try_sum

from fleetmart.operators.merge import incremental_rows, semi_join
from fleetmart.operators.sets import union_all
from fleetmart.plans.reporting import record_test_results
from fleetmart.plans.telemetry import clean, star, typed
from fleetmart.schemas.telemetry import (
    FAILURE_DATASET,
    MEASURE_TYPE,
    READING_DATASETS,
    RECORD_KEY,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.store import TableStore
from fleetmart.sources.workspace import materialize, materialized, release_materialized

# Warehouse table name -> date column, or None if the table has none.
TABLE_DATE_COLUMNS = {
    typed.READINGS_TABLE.name: "observation_date",
    typed.FAILURES_TABLE.name: "failure_date",
    clean.CLEAN: "observation_date",
    clean.QUARANTINE: "observation_date",
    clean.COHORT_TABLE: "observation_date",
    star.DRIVE_DIM: None,
    star.DATE_DIM: "full_date",
    star.DAILY_FACT: "observation_date",
    star.COHORT_DAILY_FACT: "observation_date",
    star.EVENT_FACT: "failure_date",
    star.COHORT_EVENT_FACT: "failure_date",
}


def build_warehouse(
    store: TableStore,
    raw_readings: Mapping[str, DataFrame] | None = None,
    raw_failures: Mapping[str, DataFrame] | None = None,
    full_refresh: bool = False,
    changes_only: bool = False,
) -> DataFrame:
    """Update the typed tables and all downstream tables, and return the test report.

    The raw tables (name -> DataFrame) default to those in the store. Downstream tables are rebuilt by
    default; with ``changes_only``, only records loaded since the last run are propagated. Test failures
    are reported but do not stop the build. Downstream tables are updated in a single commit, so an
    interrupted build can simply be rerun.
    """
    spark = store.spark
    raw_readings = raw_readings or {
        d.raw_table: store.read(d.raw_table) for d in READING_DATASETS
    }
    raw_failures = raw_failures or {
        FAILURE_DATASET.raw_table: store.read(FAILURE_DATASET.raw_table)
    }
    readings, failures = run_concurrently(
        spark,
        partial(
            typed.load_typed, store, typed.READINGS_TABLE, raw_readings, full_refresh
        ),
        partial(
            typed.load_typed, store, typed.FAILURES_TABLE, raw_failures, full_refresh
        ),
    )
    update_fn = (
        _apply_incremental_changes
        if changes_only and not full_refresh and star.DAILY_FACT in store
        else _rebuild_downstream_tables
    )
    summary = update_fn(store, readings, failures)
    report_df = _test_layers(store, readings, failures, summary)
    release_materialized(summary)
    return report_df


def describe_warehouse(store: TableStore) -> DataFrame:
    """Compute control totals per table: row count, date range and sum of reallocated sectors."""
    return union_all(
        _read_dates_and_measures(store, name, ["r_5"]).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.min("row_date").alias("first_date"),
            F.max("row_date").alias("last_date"),
            try_sum("r_5").alias("r_5_sum"),
        )
        for name in TABLE_DATE_COLUMNS
    )


def compute_daily_totals(store: TableStore, measures: Sequence[str] = ()) -> DataFrame:
    """Compute control totals per table and ``row_date``: ``row_count`` and exact sums of ``measures``."""
    combined_df = union_all(
        _read_dates_and_measures(store, name, measures).withColumn(
            "table_name", lit(name)
        )
        for name in TABLE_DATE_COLUMNS
    )
    return combined_df.groupBy("table_name", "row_date").agg(
        count("*").alias("row_count"),
        *(try_sum(name).alias(f"{name}_sum") for name in measures),
    )


def find_affected_dates(changed: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct observation dates of changed readings and their previous versions in ``existing_df``."""
    versions = (changed, semi_join(existing_df, changed, RECORD_KEY))
    return (
        union_all(df.select("observation_date") for df in versions).dropna().distinct()
    )


def _rebuild_downstream_tables(
    store: TableStore, readings: DataFrame, failures: DataFrame
) -> DataFrame:
    """Rebuild all tables downstream of the typed layer and return the materialized drive summary."""
    clean_snapshots = clean.stage_clean_and_quarantine(store, readings)
    clean_df = store.read(clean_snapshots[clean.CLEAN])
    summary = materialize(star.summarise_drives(clean_df, failures))
    cohort_snapshots, star_snapshots = run_concurrently(
        store.spark,
        partial(clean.stage_cohort, store, clean_df),
        partial(star.stage_star, store, clean_df, failures, summary),
    )
    store.commit(
        clean.with_yearly_tables(store, clean_snapshots | cohort_snapshots)
        | star_snapshots
    )
    return summary


def _apply_incremental_changes(
    store: TableStore, readings: DataFrame, failures: DataFrame
) -> DataFrame:
    """Propagate readings past the clean layer's high-water mark and return the materialized drive summary."""
    existing_df = store.read(clean.CLEAN)
    watermark_col = "bronze_ingested_at"
    processed_df = existing_df.select(watermark_col).union(
        store.read(clean.QUARANTINE).select(watermark_col)
    )
    changed_df = incremental_rows(readings, watermark_col, processed_df, watermark_col)
    clean_snapshots = clean.stage_changed_readings(store, changed_df)
    clean_df = store.read(clean_snapshots[clean.CLEAN])
    summary = materialize(star.summarise_drives(clean_df, failures))
    with materialized(
        find_affected_dates(changed_df, existing_df)
    ) as affected_dates_df:
        store.commit(
            clean.with_yearly_tables(store, clean_snapshots)
            | star.stage_star(store, clean_df, failures, summary, affected_dates_df)
        )
    return summary


def _test_layers(
    store: TableStore, readings: DataFrame, failures: DataFrame, summary: DataFrame
) -> DataFrame:
    tables = star.read_star(store, undecoded=True)
    undecoded_typed_df, undecoded_clean_df = map(
        store.read_undecoded, (typed.READINGS_TABLE.name, clean.CLEAN)
    )
    key_tests_df = star.star_key_test_report(tables, summary).withColumn(
        "test", concat_ws("_", "test", "subject")
    )
    report_builders = {
        "typed_tests": lambda: typed.build_typed_test_report(
            {typed.READINGS_TABLE: undecoded_typed_df, typed.FAILURES_TABLE: failures}
        ),
        "clean_tests": lambda: clean.clean_test_report(
            store, readings, undecoded_typed_df
        ),
        "cohort_tests": lambda: clean.cohort_test_report(
            store, store.read(clean.CLEAN), undecoded_clean_df
        ),
        "star_tests": lambda: star.build_star_test_report(tables, summary),
        "star_key_tests": lambda: key_tests_df.drop("subject"),
    }

    def run_tests(name: str) -> DataFrame:
        return record_test_results(store, name, report_builders[name]())

    return union_all(
        run_concurrently(
            store.spark, *(partial(run_tests, name) for name in report_builders)
        )
    )


def _read_dates_and_measures(
    store: TableStore, name: str, measures: Sequence[str]
) -> DataFrame:
    """Read a table's date column and the given measures, filling missing columns with null."""
    df = store.read(name)
    measure_exprs = (
        (
            measure
            if measure in df.columns
            else f"CAST(NULL AS {MEASURE_TYPE}) AS {measure}"
        )
        for measure in measures
    )
    return df.selectExpr(
        f"CAST({TABLE_DATE_COLUMNS[name] or 'NULL'} AS DATE) AS row_date",
        *measure_exprs,
    )
