"""Load the monthly trip files into the raw table.

A file's rows and its log entry are committed atomically. If a run is interrupted, each file is
either both loaded and logged or neither, so the next run needs no recovery step.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    lit,
    regexp_extract,
    when,
)

from fleetmart.errors import ValidationError
from fleetmart.functions.records import join_sorted_array
from fleetmart.plans.reporting import warn_about
from fleetmart.schemas.trips import TRIP_FIELDS
from fleetmart.session import run_concurrently
from fleetmart.sources.landing import list_files
from fleetmart.sources.parquet_files import read_conformed, read_footers
from fleetmart.sources.store import TableStore
from fleetmart.sources.workspace import materialize, release_materialized

RAW_TRIPS = "raw_trips"
LOAD_LOG = "trip_load_log"
LOAD_REPORT = "trip_load_report"
SUCCESS = "SUCCESS"

_FILE_PERIOD_PATTERN = r"(\d{4})-(0[1-9]|1[0-2])\.parquet\z"


def load_trip_files(store: TableStore, landing_dir: str) -> DataFrame:
    """Load all files in the landing directory that have no successful load log entry.

    Each file loads atomically, and a failed file does not block the others. Returns one row
    per file with ``outcome`` (SKIPPED, LOADED or FAILED), the failure ``reason`` and ``row_count``.
    """
    spark = store.spark
    skipped_df, pending_df = _split_loaded_and_pending(
        store, list_files(spark, landing_dir)
    )
    footers_df = materialize(read_footers(pending_df))
    conformed_df, loaded_at = run_concurrently(
        spark,
        lambda: materialize(read_conformed(footers_df, TRIP_FIELDS)),
        lambda: _next_load_timestamp(store),
    )
    report_snapshot = store.stage(
        LOAD_REPORT,
        _determine_load_outcomes(footers_df, conformed_df).unionByName(
            skipped_df, allowMissingColumns=True
        ),
    )
    report_df = store.read(report_snapshot)
    accepted_df = report_df.filter(col("outcome") == "LOADED")

    trips_df = conformed_df.join(accepted_df, "file_name", "left_semi")
    trips_snapshot = store.stage(
        RAW_TRIPS,
        trips_df.select(*TRIP_FIELDS, *_lineage_columns(loaded_at, prefix="_")),
    )
    log_entries_df = accepted_df.select(
        *_lineage_columns(loaded_at, prefix=""),
        "row_count",
        lit(SUCCESS).alias("status"),
    )
    log_snapshot, written_count, expected_count, _ = run_concurrently(
        spark,
        lambda: store.stage_append(LOAD_LOG, log_entries_df),
        store.read(trips_snapshot).count,
        lambda: accepted_df.agg(F.sum("row_count")).first()[0] or 0,
        lambda: warn_about(
            report_df.filter(col("outcome") == "FAILED").select("file_name", "reason"),
            "Failed trip file",
        ),
    )
    release_materialized(footers_df, conformed_df)
    if written_count != expected_count:
        raise ValidationError(
            f"The files changed while loading: {written_count} rows were written, not {expected_count}"
        )
    store.commit(
        {
            RAW_TRIPS: store.appended(RAW_TRIPS, trips_snapshot),
            LOAD_LOG: log_snapshot,
            LOAD_REPORT: report_snapshot,
        }
    )
    return report_df.select("file_name", "outcome", "reason", "row_count")


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Compare each file's columns with the expected trip schema, reading only the Parquet footers."""
    expected_cols = lit(list(TRIP_FIELDS))
    expected_numeric_cols = lit(
        [name for name, dtype in TRIP_FIELDS.items() if dtype in ("bigint", "double")]
    )
    actual_cols = col("columns.name")
    non_numeric_cols = F.filter("columns", lambda column: ~column.numeric).getField(
        "name"
    )
    return read_footers(files_df).select(
        "file_name",
        "readable",
        join_sorted_array(array_except(expected_cols, actual_cols)).alias(
            "missing_columns"
        ),
        join_sorted_array(array_except(actual_cols, expected_cols)).alias(
            "unexpected_columns"
        ),
        join_sorted_array(
            array_intersect(expected_numeric_cols, non_numeric_cols)
        ).alias("non_numeric_columns"),
        (actual_cols == expected_cols).alias("exact_order"),
        "row_count",
    )


def _split_loaded_and_pending(
    store: TableStore, files_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use the load log to split files into already loaded (marked SKIPPED) and pending."""
    skipped_df = files_df.limit(0)
    if LOAD_LOG in store:
        logged_df = (
            store.read(LOAD_LOG)
            .filter(col("status") == SUCCESS)
            .select(col("source_file").alias("file_name"))
        )
        skipped_df, files_df = (
            files_df.join(logged_df, "file_name", how)
            for how in ("left_semi", "left_anti")
        )
    return skipped_df.withColumn("outcome", lit("SKIPPED")), files_df


def _determine_load_outcomes(
    footers_df: DataFrame, conformed_df: DataFrame
) -> DataFrame:
    """Determine each pending file's outcome from its name, footer and row-level errors."""
    errors_df = (
        conformed_df.dropna(subset="problem")
        .groupBy("file_name")
        .agg(F.max("problem").alias("problem"))
    )
    reason = (
        when(~col("file_name").rlike(_FILE_PERIOD_PATTERN), "NO_PERIOD_IN_NAME")
        .when(~col("readable"), "UNREADABLE")
        .otherwise(col("problem"))
    )
    return footers_df.join(errors_df, "file_name", "left").select(
        "file_name",
        "uri",
        when(reason.isNull(), "LOADED").otherwise("FAILED").alias("outcome"),
        reason.alias("reason"),
        "row_count",
        "row_groups",
    )


def _next_load_timestamp(store: TableStore) -> datetime:
    """Return the current time, advanced past all previous loads because deduplication keeps the earliest."""
    now = datetime.now(UTC).replace(tzinfo=None)
    last_loaded_at = (
        store.read(RAW_TRIPS).agg(F.max("_loaded_at")).first()[0]
        if RAW_TRIPS in store
        else None
    )
    return (
        now
        if last_loaded_at is None
        else max(now, last_loaded_at + timedelta(microseconds=1))
    )


def _lineage_columns(loaded_at: datetime, prefix: str) -> list[Column]:
    """Build the source file, period and load time columns. The period comes from the file name, not the data."""
    year, month = (
        regexp_extract("file_name", _FILE_PERIOD_PATTERN, group).cast("int")
        for group in (1, 2)
    )
    columns = {
        "source_file": col("file_name"),
        "source_year": year,
        "source_month": month,
        "loaded_at": lit(loaded_at.isoformat()).cast("timestamp_ntz"),
    }
    return [column.alias(prefix + name) for name, column in columns.items()]
