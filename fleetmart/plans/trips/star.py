"""The trip star schema: six dimensions and a fact table with one row per clean trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fleetmart.functions.keys import date_key, time_key
from fleetmart.functions.sql_text import sql_literal
from fleetmart.operators import dimensions
from fleetmart.operators.checks import (
    count_failures,
    count_key_failures,
    count_lost_rows,
    build_test_report,
)
from fleetmart.operators.columnwise import stack
from fleetmart.operators.sets import union_all
from fleetmart.plans.reporting import record_test_results
from fleetmart.plans.trips.clean import (
    CLEAN_TRIPS,
    build_clean_test_report,
    stage_clean_trips,
)
from fleetmart.plans.trips.load import RAW_TRIPS, load_trip_files
from fleetmart.schemas.trips import (
    CODE_DIMENSIONS,
    DAY_PERIODS,
    PICKUP_TIME_COLUMN,
    TRIP_LINEAGE,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.store import DatePartitioning, TableStore

TRIP_FACT = "fct_trips"
DATE_DIM = "dim_trip_date"
TIME_DIM = "dim_time"
LOCATION_DIM = "dim_location"
BY_MONTH = DatePartitioning("date_key", keyed=True)

DIMENSION_KEYS = {
    DATE_DIM: "date_key",
    TIME_DIM: "time_key",
    LOCATION_DIM: "location_key",
    **{f"dim_{name}": f"{name}_key" for name in CODE_DIMENSIONS},
}
PRIMARY_KEYS = DIMENSION_KEYS | {TRIP_FACT: "trip_id"}
FOREIGN_KEYS = {
    "date_key": DATE_DIM,
    "time_key": TIME_DIM,
    "pickup_location_key": LOCATION_DIM,
    "dropoff_location_key": LOCATION_DIM,
    **{f"{name}_key": f"dim_{name}" for name in CODE_DIMENSIONS},
}
_REQUIRED_KEYS = ("date_key", "time_key")
# Additive measures of the fact table, in column order.
_MEASURES = (
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
)


def build_location_dimension(zones_df: DataFrame) -> DataFrame:
    """Build the location dimension from the full zone lookup, keyed by location ID."""
    return zones_df.select(
        col("locationid").alias("location_key"),
        "locationid",
        "borough",
        "zone_name",
        "service_zone",
    )


def build_date_dimension(trips_df: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct pickup dates."""
    return dimensions.observed_date_dimension(trips_df, PICKUP_TIME_COLUMN)


def build_time_dimension(trips_df: DataFrame) -> DataFrame:
    """Build the time-of-day dimension from the distinct pickup times, at one-second grain."""
    return dimensions.time_dimension(trips_df, PICKUP_TIME_COLUMN, DAY_PERIODS)


def build_code_dimensions(trips_df: DataFrame) -> DataFrame:
    """Build the payment, rate and vendor dimensions from observed codes. Only payment keeps a null code."""
    return dimensions.code_dimensions(trips_df, CODE_DIMENSIONS, keep_null=["payment"])


def build_trip_fact(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Build the fact table with one row per clean trip. Trips with an unmatched zone are kept with a null key.

    The other dimensions are derived from the trips, so their keys need no lookup join.
    """
    for field, key in (
        ("pulocationid", "pickup_location_key"),
        ("dolocationid", "dropoff_location_key"),
    ):
        trips_df = trips_df.join(
            zones_df.select(col("locationid").alias(key)),
            col(field) == col(key),
            "left",
        )
    return trips_df.select(
        "trip_id",
        date_key(PICKUP_TIME_COLUMN).alias("date_key"),
        time_key(PICKUP_TIME_COLUMN).alias("time_key"),
        "pickup_location_key",
        "dropoff_location_key",
        *(
            col(field).alias(f"{name}_key")
            for name, (field, _) in CODE_DIMENSIONS.items()
        ),
        *_MEASURES,
        *TRIP_LINEAGE,
    )


def build_star_tables(trips_df: DataFrame, zones_df: DataFrame) -> dict[str, DataFrame]:
    """Build the fact table and its six dimensions, keyed by table name."""
    tables = {
        TRIP_FACT: build_trip_fact(trips_df, zones_df),
        DATE_DIM: build_date_dimension(trips_df),
        TIME_DIM: build_time_dimension(trips_df),
        LOCATION_DIM: build_location_dimension(zones_df),
    }
    for name, (field, _) in CODE_DIMENSIONS.items():
        codes_df = build_code_dimensions(trips_df).filter(col("dimension") == name)
        tables[f"dim_{name}"] = codes_df.select(
            col("code").alias(f"{name}_key"), col("code").alias(field), "description"
        )
    return tables


def build_star_test_report(
    tables: dict[str, DataFrame], trips_df: DataFrame
) -> DataFrame:
    """Test all primary keys, the seven foreign keys and the fact table's row count.

    Fact rows are counted per key value in a single pass, so only the aggregates are joined to the dimensions.
    """
    dimension_keys_df = union_all(
        tables[table].select(
            lit(table).alias("dimension"), col(key).cast("bigint").alias("key")
        )
        for table, key in DIMENSION_KEYS.items()
    )
    foreign_key_exprs = [
        {
            "column": sql_literal(column),
            "dimension": sql_literal(table),
            "key": f"CAST({column} AS BIGINT)",
        }
        for column, table in FOREIGN_KEYS.items()
    ]
    orphans_df = (
        stack(tables[TRIP_FACT], [], foreign_key_exprs)
        .filter(col("key").isNotNull() | col("column").isin(*_REQUIRED_KEYS))
        .groupBy("column", "dimension", "key")
        .count()
        .join(dimension_keys_df, ["dimension", "key"], "left_anti")
    )
    orphan_tests = {
        f"orphan_{column}": F.sum(when(col("column") == column, col("count")))
        for column in FOREIGN_KEYS
    }
    return build_test_report(
        [
            count_key_failures(
                {
                    table: tables[table].select(key)
                    for table, key in PRIMARY_KEYS.items()
                }
            ),
            count_failures(TRIP_FACT, orphans_df, orphan_tests),
            count_lost_rows(TRIP_FACT, tables[TRIP_FACT], trips_df),
        ]
    )


def build_trip_star(
    store: TableStore, raw_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Rebuild the clean table and the star schema in a single commit, and return their test report.

    The clean and fact tables are partitioned by pickup month, so date range queries can skip other months.
    """
    clean_snapshot = stage_clean_trips(store, raw_df)
    trips_df = store.read(clean_snapshot)
    star_snapshots = store.stage_all(
        build_star_tables(trips_df, zones_df), {TRIP_FACT: BY_MONTH}
    )
    store.commit({CLEAN_TRIPS: clean_snapshot, **star_snapshots})
    tables = {name: store.read(snapshot) for name, snapshot in star_snapshots.items()}
    reports = run_concurrently(
        store.spark,
        lambda: record_test_results(
            store, "clean_trip_tests", build_clean_test_report(trips_df)
        ),
        lambda: record_test_results(
            store, "trip_star_tests", build_star_test_report(tables, trips_df)
        ),
    )
    return union_all(reports)


def update_trip_star(
    store: TableStore, landing_dir: str, zones_df: DataFrame
) -> DataFrame:
    """Run the monthly update: load pending files, rebuild the star schema and return the test report."""
    load_trip_files(store, landing_dir)
    return build_trip_star(store, store.read(RAW_TRIPS), zones_df)
