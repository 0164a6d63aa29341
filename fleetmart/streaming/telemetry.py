"""Streaming jobs for incoming telemetry: routing, delivery monitoring and risk scoring."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, lit, struct
from pyspark.sql.streaming import StreamingQuery

from fleetmart.functions.dates import utc_date
from fleetmart.functions.nulls import any_not_null
from fleetmart.plans.prediction.models import load_risk_model
from fleetmart.plans.telemetry.clean import stage_clean_and_quarantine
from fleetmart.plans.telemetry.typed import BY_SOURCE_MONTH, type_readings
from fleetmart.schemas.telemetry import (
    RAW_SCHEMA,
    RETAINED_MEASURES,
    get_reading_schema,
)
from fleetmart.sources.relations import repartition_small_scan
from fleetmart.sources.store import Snapshot, TableStore
from fleetmart.sources.workspace import materialized
from fleetmart.streaming.feed import (
    ParquetStreamSource,
    start_streaming_query,
    state_on_disk,
)

DELIVERY_MONITOR = "delivery_monitor"
LATEST_RISK = "latest_risk"

# Each daily file is due by the end of the following day.
_GRACE_DAYS = 1


def route_raw_stream(store: TableStore, feed: ParquetStreamSource) -> StreamingQuery:
    """Cast incoming raw records and append them to the clean and quarantine tables."""

    def stage_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        typed_df = type_readings(
            repartition_small_scan(batch_df, [BY_SOURCE_MONTH.of_rows()]),
            datetime.now(UTC),
            RETAINED_MEASURES,
        )
        return {
            name: store.appended(name, snapshot)
            for name, snapshot in stage_clean_and_quarantine(store, typed_df).items()
        }

    raw_df = feed.read(store.spark, RAW_SCHEMA).withColumn(
        "bronze_source_relation", lit(feed.folder)
    )
    return start_streaming_query(store, "route_raw", feed, raw_df, stage_batch)


def monitor_delivery(store: TableStore, feed: ParquetStreamSource) -> StreamingQuery:
    """Track volume, empty readings and delivery delay per observation date. The state is one row per date."""
    schema = get_reading_schema(["observation_date", "ingested_at", *RETAINED_MEASURES])
    delay_days = datediff(utc_date("ingested_at"), "observation_date")
    daily_metrics_df = (
        feed.read(store.spark, schema)
        .dropna(subset="observation_date")
        .groupBy("observation_date")
        .agg(
            count("*").alias("reading_count"),
            count_if(~any_not_null(RETAINED_MEASURES)).alias("empty_count"),
            count_if(delay_days > _GRACE_DAYS).alias("late_count"),
            F.max(delay_days).alias("max_delay_days"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return start_streaming_query(
        store,
        DELIVERY_MONITOR,
        feed,
        daily_metrics_df,
        lambda batch_df: store.stage_all({DELIVERY_MONITOR: batch_df}),
        "complete",
    )


def score_feature_stream(
    store: TableStore, feed: ParquetStreamSource
) -> StreamingQuery:
    """Score incoming feature rows with the saved model and upsert each drive's latest risk score.

    A late-arriving row for an older date is counted, but never overwrites a newer score.
    """
    model = load_risk_model(store)
    schema = ", ".join(
        [
            "smart_daily_key string, ssd_key string, observation_date date",
            *(f"{feature} double" for feature in model.inputs),
        ]
    )
    score_struct = struct(
        "observation_date", "smart_daily_key", model.score().alias("risk_score")
    )
    latest_risk_df = (
        feed.read(store.spark, schema)
        .groupBy("ssd_key")
        .agg(F.max(score_struct).alias("latest"), count("*").alias("scored_days"))
        .select(
            "ssd_key",
            "latest.observation_date",
            "latest.smart_daily_key",
            "scored_days",
            "latest.risk_score",
        )
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        with materialized(batch_df) as updates_df:
            return {
                LATEST_RISK: store.stage_upsert(LATEST_RISK, updates_df, ["ssd_key"])
            }

    with state_on_disk(store.spark):
        return start_streaming_query(
            store, LATEST_RISK, feed, latest_risk_df, stage_batch, "update"
        )
