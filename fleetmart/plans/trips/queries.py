"""Trip job entry points. Each reads a directory of source tables and writes any tables to a new scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.operators.checks import count_key_failures, build_test_report
from fleetmart.plans.reporting import record_test_results
from fleetmart.plans.trips import clean, load, reports, star
from fleetmart.schemas.trips import ZONE_SCHEMA
from fleetmart.session import run_concurrently
from fleetmart.sources.csv_files import read_seed, write_seed
from fleetmart.sources.landing import land_files, list_files
from fleetmart.sources.relations import read_table
from fleetmart.sources.store import TableStore
from fleetmart.sources.workspace import new_work_dir


def land_trip_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the Parquet files stored in the ``trip_files`` table to a new landing directory."""
    landing_dir = new_work_dir(spark, "landing")
    land_files(
        read_table(spark, data_dir, "trip_files").selectExpr(
            "file_name", "file_bytes AS content"
        ),
        landing_dir,
    )
    return landing_dir


def prepare_load(store: TableStore, data_dir: str, with_raw_trips: bool = False) -> str:
    """Seed the store with the load log and optionally the raw trips; land the files and return their directory."""
    sources = {load.LOAD_LOG: "trip_load_log"} | (
        {load.RAW_TRIPS: "taxi_trips"} if with_raw_trips else {}
    )
    tables = {
        name: read_table(store.spark, data_dir, source)
        for name, source in sources.items()
    }
    landing_dir, snapshots = run_concurrently(
        store.spark,
        lambda: land_trip_files(store.spark, data_dir),
        lambda: store.stage_all(tables),
    )
    store.commit(snapshots)
    return landing_dir


def trip_file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift across the trip files before loading them."""
    return load.detect_schema_drift(list_files(spark, land_trip_files(spark, data_dir)))


def trip_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files not yet logged as loaded into an empty raw table, and return it."""
    store = TableStore.scratch(spark)
    load.load_trip_files(store, prepare_load(store, data_dir))
    return store.read(load.RAW_TRIPS)


def trip_ingestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log with the raw table by month to detect duplicate and unlogged loads."""
    return reports.build_ingestion_report(
        read_table(spark, data_dir, "trip_load_log"), _load_raw_trips(spark, data_dir)
    )


def trip_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded months and rows per year and overall."""
    return reports.summarise_loads(trip_ingestion_report(spark, data_dir))


def trip_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan zone IDs and unknown codes in the raw trips."""
    return reports.find_key_violations(
        _load_raw_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def trip_clean_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test the clean trip table, and return it."""
    store = TableStore.scratch(spark)
    store.commit(
        {
            clean.CLEAN_TRIPS: clean.stage_clean_trips(
                store, _load_raw_trips(spark, data_dir)
            )
        }
    )
    trips_df = store.read(clean.CLEAN_TRIPS)
    record_test_results(
        store, "clean_trip_tests", clean.build_clean_test_report(trips_df)
    )
    return trips_df


def trip_cleaning_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips by month and cleaning outcome: kept, duplicate or the rejection reason."""
    return clean.count_cleaning_outcomes(_load_raw_trips(spark, data_dir))


def trip_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension. Duplicates share a pickup time, so no deduplication is needed."""
    return star.build_date_dimension(
        clean.filter_valid_trips(_load_raw_trips(spark, data_dir))
    )


def trip_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time-of-day dimension from the valid trips."""
    return star.build_time_dimension(
        clean.filter_valid_trips(_load_raw_trips(spark, data_dir))
    )


def trip_code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment, rate and vendor dimensions from the clean trips."""
    return star.build_code_dimensions(_load_clean_trips(spark, data_dir))


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zone lookup as CSV, load it as the location dimension and test its primary key."""
    store = TableStore.scratch(spark)
    seed_dir = new_work_dir(spark, "seed")
    write_seed(_load_zones(spark, data_dir), seed_dir)
    locations_df = store.write(
        star.LOCATION_DIM,
        star.build_location_dimension(read_seed(spark, seed_dir, ZONE_SCHEMA)),
    )
    key_failures_df = count_key_failures(
        {star.LOCATION_DIM: locations_df.select("location_key")}
    )
    record_test_results(store, "location_tests", build_test_report([key_failures_df]))
    return locations_df


def trip_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the trip star schema, and return the fact table."""
    store = TableStore.scratch(spark)
    star.build_trip_star(
        store, _load_raw_trips(spark, data_dir), _load_zones(spark, data_dir)
    )
    return store.read(star.TRIP_FACT)


def trip_star_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip star schema and return its key and row count test results."""
    return star.build_trip_star(
        TableStore.scratch(spark),
        _load_raw_trips(spark, data_dir),
        _load_zones(spark, data_dir),
    )


def trip_files_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly update on top of the existing raw trips, and return control totals per period."""
    store = TableStore.scratch(spark)
    landing_dir = prepare_load(store, data_dir, with_raw_trips=True)
    raw_before_df = store.read(load.RAW_TRIPS)
    star.update_trip_star(store, landing_dir, _load_zones(spark, data_dir))
    return reports.summarise_update(
        raw_before_df, store.read(load.RAW_TRIPS), store.read(star.TRIP_FACT)
    )


def trip_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, revenue and tips by month, borough pair and payment method."""
    return reports.build_revenue_report(
        _load_clean_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def trip_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten busiest pickup zones for each period of the day, on weekdays and weekends."""
    return reports.build_demand_profile(
        _load_clean_trips(spark, data_dir), _load_zones(spark, data_dir)
    )


def _load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_trips(_load_raw_trips(spark, data_dir))


def _load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")
