"""The raw layer: every source record as text, with its lineage and a content hash.

Loads are idempotent upserts on the record key: a corrected file updates only the records that
differ, and nothing is ever deleted. The tables are partitioned by source date, and only
partitions containing a corrected record are rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, when

from fleetmart.errors import ValidationError
from fleetmart.functions.records import canonical_json
from fleetmart.operators.checks import check_unique
from fleetmart.operators.merge import (
    changed_rows,
    semi_join,
    anti_join,
    key_range_filter,
)
from fleetmart.operators.sets import reconcile_load
from fleetmart.plans.reporting import warn_about
from fleetmart.schemas.telemetry import DATASETS, READING_FIELDS, RECORD_KEY, Dataset
from fleetmart.session import run_concurrently
from fleetmart.sources import archives
from fleetmart.sources.archives import ARCHIVE_KEY_COLUMNS, OK
from fleetmart.sources.store import DatePartitioning, Snapshot, TableStore
from fleetmart.sources.workspace import materialize, materialized, release_materialized

RECORD_COLUMNS = (*RECORD_KEY, "source_date", "source_sha256", "raw_record")
BY_SOURCE_DAY = DatePartitioning("source_date", "day")
REJECTED_ARCHIVES = "rejected_archives"
LOADED_DAYS = "loaded_days"


@dataclass(frozen=True)
class IngestReport:
    """Ingestion results: rejected archives with their reasons, and loaded row counts per source date."""

    rejected: DataFrame
    loaded_days: DataFrame


def pack_raw_records(
    staged_df: DataFrame, fields: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Serialise each row's text fields as a JSON raw record and hash it. Lineage does not affect the hash."""
    serialised_df = staged_df.withColumn(
        "raw_record", canonical_json({name: name for name in fields})
    )
    return _with_hash(serialised_df).select(*RECORD_COLUMNS)


def check_archives(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the validation result for every CSV member in the landing directory, without ingesting it."""
    datasets = list(DATASETS.values())
    members = archives.list_members(
        archives.list_archives(spark, landing_dir, datasets)
    )
    return archives.check_csv_contract(archives.read_archive_csv(members, datasets))


def ingest_archives(
    store: TableStore,
    landing_dir: str,
    datasets: Sequence[Dataset],
    start: date | None = None,
    end: date | None = None,
    loaded_at: datetime | None = None,
) -> IngestReport:
    """Load the archives in ``<landing_dir>/<dataset>/`` into one raw table per dataset.

    Given a date range, only members whose file name dates are in range are opened; failure labels
    are undated and always load. Each archive loads atomically, and a rejection never blocks the others.
    """
    spark = store.spark
    archive_listing = archives.list_archives(spark, landing_dir, datasets)
    selected_members = archives.select_backfill(
        archives.list_members(archive_listing), start, end
    )
    contents = materialize(
        _pack_archive_records(
            archives.read_archive_csv(selected_members, datasets), datasets
        )
    )
    validation_results = archives.check_csv_contract(contents)
    rejected_df = store.write(
        REJECTED_ARCHIVES, _find_rejected_archives(archive_listing, validation_results)
    )

    accepted_df = contents.filter(col("verdict").isNull()).join(
        rejected_df, list(ARCHIVE_KEY_COLUMNS), "left_anti"
    )
    lineage_renames = dict(
        zip(
            ("archive_name", "member_path", "record_number", "member_date"),
            RECORD_COLUMNS,
        )
    )
    records = {
        dataset.raw_table: accepted_df.filter(
            col("dataset") == dataset.name
        ).withColumnsRenamed(lineage_renames)
        for dataset in datasets
    }
    daily_counts = (
        validation_results.join(rejected_df, list(ARCHIVE_KEY_COLUMNS), "left_anti")
        .groupBy("dataset", col("member_date").alias("source_date"))
        .agg(count("*").alias("file_count"), F.sum("row_count").alias("row_count"))
    )
    _, loaded_days_snapshot, _ = run_concurrently(
        spark,
        partial(merge_records, store, records, loaded_at),
        partial(store.stage, LOADED_DAYS, daily_counts),
        partial(warn_about, rejected_df, "Rejected archive"),
    )
    store.commit({LOADED_DAYS: loaded_days_snapshot})
    release_materialized(contents)
    return IngestReport(rejected_df, store.read(loaded_days_snapshot))


def deduplicate_staged_records(
    staged_df: DataFrame, fields: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Convert staged rows to raw records and drop exact duplicates. Raise ``ValidationError`` on key conflicts."""
    records = materialize(pack_raw_records(staged_df, fields).distinct())
    if conflict := check_unique(records, RECORD_KEY).first():
        raise ValidationError(
            f"The staged load has differing rows for record {conflict[:3]}"
        )
    return records


def merge_records(
    store: TableStore,
    records: Mapping[str, DataFrame],
    loaded_at: datetime | None = None,
) -> None:
    """Upsert records, which must be unique by record key, into the named raw tables in one commit.

    New keys are inserted and records with a changed hash are updated; both get the load timestamp.
    Nothing is committed unless every record key is present in its table after the merge.
    """
    ingested_at = loaded_at or datetime.now(UTC)
    merge_tasks = [
        partial(_stage_merge, store, table, df.select(*RECORD_COLUMNS), ingested_at)
        for table, df in records.items()
    ]
    store.commit(dict(zip(records, run_concurrently(store.spark, *merge_tasks))))


def compare_with_raw(
    staged_df: DataFrame, raw_df: DataFrame, fields: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Return the records that differ between a staged load and the same source files in the raw table.

    Staged keys missing from the raw table indicate an incomplete load and trigger a warning.
    """
    file_key = RECORD_KEY[:2]
    in_scope_df = semi_join(
        raw_df, materialize(staged_df.select(*file_key).distinct()), file_key
    )
    differences = materialize(
        reconcile_load(
            pack_raw_records(staged_df, fields),
            in_scope_df,
            RECORD_KEY,
            "source_sha256",
        )
    )
    warn_about(
        filter_missing_keys(differences).groupBy(*file_key).count(),
        "Incomplete load (archive, file, absent records)",
    )
    return differences


def filter_missing_keys(differences: DataFrame) -> DataFrame:
    """Filter the output of ``compare_with_raw`` to staged keys that are missing from the raw table."""
    return differences.filter(
        (col("reconciliation_error") == "MISSING_FROM_MERGE")
        & ~col("key_on_both_sides")
    )


def count_rows_per_source_day(raw_df: DataFrame) -> DataFrame:
    """Return file counts, row counts and ingestion times per source date, to detect low-volume or late data."""
    file_stats = raw_df.groupBy("source_date", *RECORD_KEY[:2]).agg(
        count("*").alias("rows"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    return file_stats.groupBy("source_date").agg(
        count("*").alias("file_count"),
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
    )


def _with_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("source_sha256", sha2("raw_record", 256))


def _pack_archive_records(
    contents: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    """Replace ``fields`` with a JSON raw record and its hash, taking field names from the dataset's header."""
    record_exprs = []
    for header in dict.fromkeys(dataset.header for dataset in datasets):
        uses_header = col("dataset").isin(
            [dataset.name for dataset in datasets if dataset.header == header]
        )
        record_json = canonical_json(
            {name: f"fields[{position}]" for position, name in enumerate(header)}
        )
        record_exprs.append(when(uses_header & col("verdict").isNull(), record_json))
    return _with_hash(contents.withColumn("raw_record", coalesce(*record_exprs))).drop(
        "fields"
    )


def _find_rejected_archives(
    archive_listing: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return archives with no selected members or with an invalid member, reporting the first by path."""
    member_error = when(col("verdict") != OK, struct("member_path", "verdict"))
    archive_results = validation_results.groupBy(*ARCHIVE_KEY_COLUMNS).agg(
        count("*").alias("members"), F.min(member_error).alias("fault")
    )
    reason = when(col("members").isNull(), "NO_SELECTED_MEMBER").otherwise(
        col("fault.verdict")
    )
    return (
        archive_listing.join(archive_results, list(ARCHIVE_KEY_COLUMNS), "left")
        .select(*ARCHIVE_KEY_COLUMNS, reason.alias("reason"), "fault.member_path")
        .dropna(subset="reason")
    )


def _stage_merge(
    store: TableStore, table: str, records: DataFrame, loaded_at: datetime
) -> Snapshot:
    incoming_df = records.withColumn("ingested_at", lit(loaded_at))
    range_filter = lit(True)
    if table not in store:
        snapshot = store.stage(table, incoming_df, periods=BY_SOURCE_DAY)
    elif (range_filter := key_range_filter(records, RECORD_KEY)) is None:
        return store.tables()[table]
    else:
        changed_df = changed_rows(
            incoming_df,
            store.read(table).filter(range_filter),
            RECORD_KEY,
            "source_sha256",
        )
        with materialized(changed_df) as upserts:
            snapshot = store.stage_upsert(table, upserts, RECORD_KEY)
    if missing_count := anti_join(
        records, store.read(snapshot).filter(range_filter), RECORD_KEY
    ).count():
        raise ValidationError(
            f"{missing_count} loaded records are missing from {table}"
        )
    return snapshot
