"""Telemetry jobs. Each reads a directory of source tables and writes any tables to a new scratch store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, unix_seconds

from fleetmart.functions.nulls import non_null_count
from fleetmart.functions.records import concat_values
from fleetmart.operators.merge import null_safe_join, merge_actions
from fleetmart.operators.sets import union_all
from fleetmart.plans.reporting import record_test_results
from fleetmart.plans.telemetry import clean, raw, reports, star, typed, warehouse
from fleetmart.schemas.telemetry import (
    COHORT_MEASURES,
    DATASETS,
    FAILURE_DATASET,
    MEASURES,
    READING_DATASETS,
    RECORD_KEY,
    RETAINED_MEASURES,
    STAGED_SCHEMA,
    Dataset,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.csv_files import read_staged_csv, write_staged_csv
from fleetmart.sources.landing import land_files
from fleetmart.sources.relations import (
    read_table,
    read_undecoded,
    repartition_small_scan,
)
from fleetmart.sources.store import TableStore
from fleetmart.sources.workspace import materialize, materialized, new_work_dir

RELOAD_TIME = datetime(2020, 3, 1, tzinfo=UTC)

_TYPED_LINEAGE = (
    *RECORD_KEY,
    "bronze_source_relation",
    "source_date",
    "source_sha256",
    "bronze_ingested_at",
    "silver_loaded_at",
)


def land_archives(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset]
) -> str:
    """Export the datasets' ZIP files from ``drive_archives`` to a new landing directory and return its path."""
    landing_dir = new_work_dir(spark, "landing")
    archives = read_table(spark, data_dir, "drive_archives").filter(
        col("dataset").isin([d.name for d in datasets])
    )
    land_files(
        archives.selectExpr(
            "dataset AS subfolder", "archive_name AS file_name", "zip_bytes AS content"
        ),
        landing_dir,
    )
    return landing_dir


def prepare_reload(store: TableStore, data_dir: str) -> list[DataFrame]:
    """Copy the raw table into the store and return it along with the deduplicated reload records."""
    raw_df, staged_df = (
        read_table(store.spark, data_dir, name)
        for name in ("smart_raw", "smart_staged")
    )
    return run_concurrently(
        store.spark,
        lambda: store.write(
            "smart_raw",
            repartition_small_scan(raw_df, ["source_date"]),
            periods=raw.BY_SOURCE_DAY,
        ),
        lambda: raw.deduplicate_staged_records(
            repartition_small_scan(staged_df, RECORD_KEY)
        ),
    )


def merge_staged_reload(store: TableStore, data_dir: str) -> DataFrame:
    """Upsert the staged reload with a timestamp later than all previous loads and return the raw table."""
    existing_df, records = prepare_reload(store, data_dir)
    max_ingested_seconds = (
        existing_df.agg(unix_seconds(F.max("ingested_at"))).first()[0] or 0
    )
    loaded_at = max(
        datetime.now(UTC),
        datetime.fromtimestamp(max_ingested_seconds, UTC) + timedelta(seconds=1),
    )
    raw.merge_records(store, {"smart_raw": records}, loaded_at)
    return store.read("smart_raw")


def build_star(store: TableStore, data_dir: str) -> dict[str, DataFrame]:
    """Build and test the star schema from the typed tables, and return its stored tables by name."""
    readings, failures = _load_clean_readings_and_failures(store.spark, data_dir)
    with materialized(star.summarise_drives(readings, failures)) as summary:
        store.commit(star.stage_star(store, readings, failures, summary))
        record_test_results(
            store,
            "star_tests",
            star.build_star_test_report(star.read_star(store, undecoded=True), summary),
        )
    return star.read_star(store)


def archive_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every CSV member of the archives against its data contract and return the results."""
    return raw.check_archives(
        spark, land_archives(spark, data_dir, list(DATASETS.values()))
    ).drop("dataset")


def telemetry_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the telemetry archives and return the union of the raw tables."""
    return _ingest(spark, data_dir, READING_DATASETS)


def failure_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the failure label archives and return the raw label table."""
    return _ingest(spark, data_dir, [FAILURE_DATASET])


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "smart_2019",
    start: date = date(2019, 3, 1),
    end: date = date(2019, 3, 7),
) -> DataFrame:
    """Backfill a date range without opening archive members outside it, and return the raw table."""
    return _ingest(spark, data_dir, [DATASETS[dataset]], start, end)


def staged_csv_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a reload as gzip CSV files, read them back and serialise each row as a raw record."""
    staging_dir = new_work_dir(spark, "stage")
    write_staged_csv(
        repartition_small_scan(read_table(spark, data_dir, "smart_staged"), RECORD_KEY),
        staging_dir,
    )
    return raw.pack_raw_records(read_staged_csv(spark, staging_dir, STAGED_SCHEMA))


def raw_reload_merge(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RELOAD_TIME
) -> DataFrame:
    """Upsert a staged reload into the raw table and return the table with each row's merge action."""
    store = TableStore.scratch(spark)
    existing_df, records = prepare_reload(store, data_dir)
    raw.merge_records(store, {"smart_raw": records}, loaded_at)
    return store.read("smart_raw").join(
        merge_actions(existing_df, records, RECORD_KEY, "source_sha256"),
        list(RECORD_KEY),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table against a staged load and return the missing, stale or extra records."""
    staged_df = repartition_small_scan(
        read_table(spark, data_dir, "smart_staged"), RECORD_KEY
    )
    return raw.compare_with_raw(staged_df, read_table(spark, data_dir, "smart_raw"))


def raw_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw table's files and records per source date, with the first and last ingestion times."""
    return raw.count_rows_per_source_day(read_table(spark, data_dir, "smart_raw"))


def telemetry_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh and test the typed telemetry table, and return it with its measures concatenated."""
    return _run_typed_load(
        spark, data_dir, typed.READINGS_TABLE, "smart_raw", full_refresh=True
    ).select(
        "silver_record_id",
        "source_file_row_hash_key",
        "disk_id",
        "observation_date",
        "model_code",
        "r_5",
        concat_values(MEASURES).alias("measure_values"),
        *_TYPED_LINEAGE,
    )


def failure_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw failure labels into the typed layer, test them, and return the table."""
    return _run_typed_load(
        spark, data_dir, typed.FAILURES_TABLE, "failure_raw", full_refresh=False
    )


def telemetry_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the typed load once before merging a reload and twice after; tag each row with the run that wrote it."""
    store = TableStore.scratch(spark)
    run_times = []

    def run_incremental_load(raw_df: DataFrame) -> DataFrame:
        run_times.append(datetime.now(UTC))
        return typed.load_typed(
            store, typed.READINGS_TABLE, {"smart_raw": raw_df}, loaded_at=run_times[-1]
        )

    def merge_reload() -> None:
        raw.merge_records(
            store, {"smart_raw": prepare_reload(store, data_dir)[1]}, RELOAD_TIME
        )

    run_concurrently(
        spark,
        lambda: run_incremental_load(read_table(spark, data_dir, "smart_raw")),
        merge_reload,
    )
    run_incremental_load(store.read("smart_raw"))
    return run_incremental_load(store.read("smart_raw")).select(
        "silver_record_id",
        "disk_id",
        "model_code",
        "observation_date",
        "r_5",
        "r_12",
        "r_194",
        non_null_count(MEASURES).alias("measure_count"),
        "source_sha256",
        "bronze_ingested_at",
        array_position(lit(run_times), col("silver_loaded_at"))
        .cast("int")
        .alias("written_by_run"),
    )


def typed_layer_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every typed reading and failure that violates a completeness, date or pairing rule."""
    sources = {
        "smart_readings": typed.READINGS_TABLE,
        "drive_failures": typed.FAILURES_TABLE,
    }
    return union_all(
        typed.find_rule_violations(table, read_table(spark, data_dir, name), name)
        for name, table in sources.items()
    )


def telemetry_clean_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into clean and quarantine tables, check that no rows were lost, and return their union."""
    store = TableStore.scratch(spark)
    _build_clean_layer(store, data_dir)
    return (
        store.read(clean.CLEAN)
        .unionByName(store.read(clean.QUARANTINE), allowMissingColumns=True)
        .select(
            "silver_record_id",
            "disk_id",
            "observation_date",
            "model_code",
            *RECORD_KEY,
            "source_date",
            "r_5",
            concat_values(RETAINED_MEASURES).alias("measure_values"),
            "source_year",
            "audit_reason",
        )
    )


def clean_layer_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean layer and return its reconciliation test results."""
    return _build_clean_layer(TableStore.scratch(spark), data_dir)


def cohort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the MC1 readings and their 44 measures from all years of clean telemetry."""
    store = TableStore.scratch(spark)
    readings = clean.clean_readings(read_table(spark, data_dir, "smart_readings"))
    clean.build_cohort(store, readings)
    record_test_results(
        store, "cohort_tests", clean.cohort_test_report(store, readings)
    )
    return store.read(clean.COHORT_TABLE).selectExpr(
        "disk_id",
        "observation_date",
        "model_code",
        *RECORD_KEY,
        "source_date",
        *COHORT_MEASURES,
    )


def drive_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every drive seen in clean telemetry or failures, with its surrogate key."""
    return star.drive_dimension(*_load_clean_readings_and_failures(spark, data_dir))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the continuous date dimension shared by the daily and failure fact tables."""
    return star.build_date_dimension(
        *_load_clean_readings_and_failures(spark, data_dir)
    )


def failure_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the failure fact table, flagging the rows that also belong to the MC1 fact table."""
    return star.build_event_fact(
        read_table(spark, data_dir, "drive_failures"),
        clean.is_cohort().alias("in_mc1_fact"),
    )


def telemetry_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the star schema, and return the daily fact table for all models."""
    return build_star(TableStore.scratch(spark), data_dir)[star.DAILY_FACT].select(
        "smart_daily_key",
        "ssd_key",
        "observation_date_key",
        "observation_date",
        "r_5",
        concat_values(RETAINED_MEASURES).alias("measure_values"),
    )


def cohort_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the star schema, and return the cohort's daily fact table, which the feature job reads."""
    return build_star(TableStore.scratch(spark), data_dir)[star.COHORT_DAILY_FACT]


def star_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star schema's twenty data tests before a build, without writing its tables."""
    readings, failures = _load_clean_readings_and_failures(spark, data_dir)
    summary = materialize(star.summarise_drives(readings, failures))
    return star.build_star_test_report(
        star.build_star_tables(readings, failures, summary), summary
    )


def star_key_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and test its stored keys, drive coverage and failure counts."""
    store, (readings, failures) = TableStore.scratch(
        spark
    ), _load_clean_readings_and_failures(spark, data_dir)
    summary = materialize(star.summarise_drives(readings, failures))
    store.commit(star.stage_star(store, readings, failures, summary))
    return star.star_key_test_report(star.read_star(store), summary)


def warehouse_build_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test every layer from the raw tables, and return each table's control totals."""
    store = TableStore.scratch(spark)
    readings, failures = (
        {name: read_table(spark, data_dir, name)}
        for name in ("smart_raw", "failure_raw")
    )
    warehouse.build_warehouse(store, readings, failures)
    return warehouse.describe_warehouse(store)


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, apply a reload incrementally, and return each table's daily totals and previous row counts."""
    store = TableStore.scratch(spark)
    readings, failures = (
        {name: read_table(spark, data_dir, name)}
        for name in ("smart_raw", "failure_raw")
    )
    _, merged_df = run_concurrently(
        spark,
        lambda: warehouse.build_warehouse(store, readings, failures),
        lambda: merge_staged_reload(store, data_dir),
    )
    previous_totals = warehouse.compute_daily_totals(store).withColumnRenamed(
        "row_count", "previous_row_count"
    )
    warehouse.build_warehouse(
        store, {"smart_raw": merged_df}, failures, changes_only=True
    )
    join_keys = ["table_name", "row_date"]
    current_totals = warehouse.compute_daily_totals(store, ["r_12", "r_194"])
    joined_df = null_safe_join(
        current_totals, previous_totals, join_keys, "left"
    ).fillna(0, "previous_row_count")
    return joined_df.select(
        *join_keys, "row_count", "previous_row_count", "r_12_sum", "r_194_sum"
    )


def drive_lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each drive's observation period and failures."""
    return reports.summarise_drive_lifecycles(
        *_load_clean_readings_and_failures(spark, data_dir)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each drive's daily time series."""
    return reports.find_reporting_gaps(read_table(spark, data_dir, "smart_readings"))


def monthly_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure counts and the annualised failure rate per month and model."""
    return reports.compute_failure_rates(
        *_load_clean_readings_and_failures(spark, data_dir)
    )


def approx_active_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many disks of each model reported, per month and overall."""
    return reports.estimate_active_drives(read_table(spark, data_dir, "smart_readings"))


def _ingest(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    store = TableStore.scratch(spark)
    raw.ingest_archives(
        store, land_archives(spark, data_dir, datasets), datasets, start, end
    )
    return union_all(store.read(dataset.raw_table) for dataset in datasets).select(
        *raw.RECORD_COLUMNS
    )


def _run_typed_load(
    spark: SparkSession,
    data_dir: str,
    table: typed.TypedTable,
    source: str,
    full_refresh: bool,
) -> DataFrame:
    store = TableStore.scratch(spark)
    typed_df = typed.load_typed(
        store, table, {source: read_table(spark, data_dir, source)}, full_refresh
    )
    record_test_results(
        store, "typed_tests", typed.build_typed_test_report({table: typed_df})
    )
    return typed_df


def _build_clean_layer(store: TableStore, data_dir: str) -> DataFrame:
    readings, undecoded_df = (
        reader(store.spark, data_dir, "smart_readings")
        for reader in (read_table, read_undecoded)
    )
    return record_test_results(
        store, "clean_tests", clean.build_and_test_clean(store, readings, undecoded_df)
    )


def _load_clean_readings_and_failures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings = clean.clean_readings(read_table(spark, data_dir, "smart_readings"))
    return readings, read_table(spark, data_dir, "drive_failures")
