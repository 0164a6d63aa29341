"""Entry points that run each streaming job by replaying a source table in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetmart.functions.nulls import non_null_count
from fleetmart.operators.sets import union_all
from fleetmart.plans.telemetry.clean import CLEAN, QUARANTINE
from fleetmart.schemas.telemetry import DRIVE_DAY_KEY_COLUMNS, RETAINED_MEASURES
from fleetmart.session import run_concurrently
from fleetmart.sources.relations import read_table
from fleetmart.sources.store import TableStore
from fleetmart.streaming import series, telemetry, trips
from fleetmart.streaming.feed import ParquetStreamSource


def stream_raw_to_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and route raw telemetry as it arrives; return the union of the clean and quarantine tables."""
    store = TableStore.scratch(spark)
    telemetry.route_raw_stream(
        store, ParquetStreamSource.replay(read_table(spark, data_dir, "smart_raw"))
    ).awaitTermination()
    measure_count = non_null_count(RETAINED_MEASURES).alias("measure_count")
    return union_all(
        store.read(table).select(
            "silver_record_id",
            *DRIVE_DAY_KEY_COLUMNS,
            "r_5",
            measure_count,
            lit(label).alias("destination"),
        )
        for table, label in ((CLEAN, "CLEAN"), (QUARANTINE, "QUARANTINE"))
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each drive's current reallocated-sector features as readings arrive."""
    store = TableStore.scratch(spark)
    series.track_current_features(
        store, _replay_readings(spark, data_dir, *DRIVE_DAY_KEY_COLUMNS, "r_5")
    ).awaitTermination()
    return store.read(series.CURRENT_FEATURES).drop("recent_days")


def stream_counter_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever reallocated sectors or link errors increase; return the alert table."""
    store = TableStore.scratch(spark)
    series.track_counter_jumps(
        store, _replay_readings(spark, data_dir, *DRIVE_DAY_KEY_COLUMNS, "r_5", "r_199")
    ).awaitTermination()
    return store.read(series.COUNTER_ALERTS)


def stream_lateness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor volume, empty readings and delivery delay per observation date."""
    store = TableStore.scratch(spark)
    feed = _replay_readings(
        spark, data_dir, "observation_date", "ingested_at", *RETAINED_MEASURES
    )
    telemetry.monitor_delivery(store, feed).awaitTermination()
    return store.read(telemetry.DELIVERY_MONITOR)


def stream_trip_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate trips as they arrive; return the daily totals per pickup borough."""
    store = TableStore.scratch(spark)
    feed = ParquetStreamSource.replay(read_table(spark, data_dir, "taxi_trips"))
    trips.aggregate_trip_stream(
        store, feed, read_table(spark, data_dir, "taxi_zones")
    ).awaitTermination()
    return store.read(trips.DAILY_TRIP_TOTALS)


def _replay_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> ParquetStreamSource:
    return ParquetStreamSource.replay(
        read_table(spark, data_dir, "smart_readings").selectExpr(*columns)
    )
