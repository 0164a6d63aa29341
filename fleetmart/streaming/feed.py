"""Stream files from a directory and commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetmart.sources.store import Snapshot, TableStore
from fleetmart.sources.workspace import new_work_dir

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_REPLAYED_ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source over a directory of incoming Parquet files.

    Without a trigger ``interval`` such as "5 minutes", the query processes the available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    @classmethod
    def replay(cls, df: DataFrame, num_batches: int = 3) -> ParquetStreamSource:
        """Replay a stored table as a new source, to backfill a streaming job from historical data.

        Each task splits its own rows into files, so no shuffle is needed.
        """
        spark = df.sparkSession
        folder = new_work_dir(spark, "feed")
        rows_per_file = min(
            _REPLAYED_ROWS_PER_FILE, max(1, -(-df.count() // (2 * num_batches)))
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
        return cls(folder, files_per_batch=max(1, -(-num_files // num_batches)))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Return a streaming DataFrame with the given schema. Other columns in the files are not read."""
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(schema)
            .options(**rate_limit_options)
            .parquet(self.folder)
        )


def start_streaming_query(
    store: TableStore,
    name: str,
    feed: ParquetStreamSource,
    stream_df: DataFrame,
    stage_batch: Callable[[DataFrame], Mapping[str, Snapshot]],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query whose micro-batches are staged by ``stage_batch`` and committed to the store.

    The checkpoint is kept in the store, so a restarted job resumes from it. Spark may replay the last
    batch after a restart; the batch ID is committed with its rows, which makes the replay idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch(name):
            store.commit(stage_batch(batch_df), {name: batch_id})
        else:
            # Spark's state store advances only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    return writer.option("checkpointLocation", f"{store.root}/_streams/{name}").start()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is already configured."""
    configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    if not configured_provider:
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if not configured_provider:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
