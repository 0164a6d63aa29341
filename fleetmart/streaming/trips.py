"""A streaming job that cleans and deduplicates incoming trips and maintains daily totals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import StreamingQuery

from fleetmart.plans.trips.clean import filter_valid_trips
from fleetmart.schemas.trips import (
    PICKUP_TIME_COLUMN,
    RAW_TRIP_SCHEMA,
    TRIP_NATURAL_KEY,
)
from fleetmart.sources.store import TableStore
from fleetmart.streaming.feed import (
    ParquetStreamSource,
    start_streaming_query,
    state_on_disk,
)

DAILY_TRIP_TOTALS = "daily_trip_totals"


def aggregate_trip_stream(
    store: TableStore, feed: ParquetStreamSource, zones_df: DataFrame
) -> StreamingQuery:
    """Maintain the count and revenue of distinct valid trips per pickup date and borough.

    Duplicates can arrive arbitrarily late, so every trip's natural key stays in the state store.
    """
    trip_keys_df = filter_valid_trips(feed.read(store.spark, RAW_TRIP_SCHEMA)).select(
        *TRIP_NATURAL_KEY
    )
    # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
    trips_df = _deduplicate_within_batches(
        trip_keys_df.withColumn("total_amount", col("total_amount") + 0.0)
    ).dropDuplicates()
    boroughs_df = zones_df.select(
        col("locationid").alias("pulocationid"), col("borough").alias("pickup_borough")
    )
    totals_df = (
        trips_df.join(boroughs_df, "pulocationid", "left")
        .groupBy(to_date(PICKUP_TIME_COLUMN).alias("pickup_date"), "pickup_borough")
        .agg(
            count("*").alias("trip_count"), F.sum("total_amount").alias("total_amount")
        )
    )
    with state_on_disk(store.spark):
        return start_streaming_query(
            store,
            DAILY_TRIP_TOTALS,
            feed,
            totals_df,
            lambda batch_df: store.stage_all({DAILY_TRIP_TOTALS: batch_df}),
            "complete",
        )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side combine, so without this all copies of a heavily
    duplicated row would be shuffled to one task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
