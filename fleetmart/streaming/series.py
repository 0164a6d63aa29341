"""Streaming jobs over each drive's daily time series: current features and counter increases.

The value for a drive-day is the maximum of its readings. Each micro-batch is pre-aggregated to that
grain before it is keyed by drive, so a serial number shared by many devices does not cause data
skew. This aggregation cannot precede Spark's per-key stateful operators, so these jobs keep their
state in tables, committed atomically with their results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_list,
    datediff,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    try_subtract,
)
from pyspark.sql.streaming import StreamingQuery

from fleetmart.operators.columnwise import unpivot
from fleetmart.operators.windows import latest_features, lookback_days
from fleetmart.plans.features.spec import ALL_FEATURES
from fleetmart.plans.telemetry.reports import filter_identified_readings
from fleetmart.plans.telemetry.star import BY_MONTH
from fleetmart.schemas.telemetry import (
    DRIVE_KEY_COLUMNS,
    DRIVE_DAY_KEY_COLUMNS,
    get_reading_schema,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.store import Snapshot, TableStore
from fleetmart.sources.workspace import cached, materialized
from fleetmart.streaming.feed import ParquetStreamSource, start_streaming_query

CURRENT_FEATURES = "current_features"
COUNTER_DAYS = "counter_days"
COUNTER_LATEST = "counter_latest"
COUNTER_ALERTS = "counter_alerts"

_DATE_COLUMN = "observation_date"
_SERIES_KEY = [*DRIVE_KEY_COLUMNS, "variable"]
# Counter values compress so well that AQE would coalesce millions of them into a single sort task.
_VALUES_PER_TASK = 500_000


def track_current_features(
    store: TableStore,
    feed: ParquetStreamSource,
    measure: str = "r_5",
    windows: Sequence[int] = ALL_FEATURES.windows,
) -> StreamingQuery:
    """Maintain one row per drive with a measure's features as of the drive's latest date.

    Each row also stores ``recent_days``, which holds only the daily values within the lookback window.
    """

    def stage_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        readings_df = batch_df
        if CURRENT_FEATURES in store:
            state_df = store.read(CURRENT_FEATURES).join(
                batch_df.select(*DRIVE_KEY_COLUMNS).distinct(),
                list(DRIVE_KEY_COLUMNS),
                "left_semi",
            )
            readings_df = batch_df.unionByName(
                state_df.select(*DRIVE_KEY_COLUMNS, inline("recent_days"))
            )
        with cached(
            _compute_current_features(readings_df, measure, windows)
        ) as features_df:
            return {
                CURRENT_FEATURES: store.stage_upsert(
                    CURRENT_FEATURES, features_df, DRIVE_KEY_COLUMNS
                )
            }

    return start_streaming_query(
        store, CURRENT_FEATURES, feed, _read_series(store, feed, [measure]), stage_batch
    )


def track_counter_jumps(
    store: TableStore,
    feed: ParquetStreamSource,
    counters: Sequence[str] = ("r_5", "r_199"),
) -> StreamingQuery:
    """Maintain an alert table of the dates on which a counter exceeds its previous non-null daily value.

    In-order data is compared with the latest value of each series and only appends alerts. A late or
    duplicate reading can create, update or retract alerts, so its series is recomputed from that date
    onward. History is read only in that case, and only the monthly partitions from that date onward.
    """

    def stage_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        values_df = unpivot(batch_df, DRIVE_DAY_KEY_COLUMNS, counters).dropna(
            subset="value"
        )
        with materialized(
            values_df.groupBy(*_SERIES_KEY, _DATE_COLUMN).agg(
                F.max("value").alias("value")
            )
        ) as incoming_df:
            stored_df, has_late_data = _load_stored_values(store, incoming_df)
            with materialized(
                _compute_daily_transitions(stored_df, incoming_df)
            ) as transitions_df:
                return _stage_transitions(store, transitions_df, has_late_data)

    return start_streaming_query(
        store, COUNTER_ALERTS, feed, _read_series(store, feed, counters), stage_batch
    )


def _read_series(
    store: TableStore, feed: ParquetStreamSource, measures: Sequence[str]
) -> DataFrame:
    return filter_identified_readings(
        feed.read(store.spark, get_reading_schema([*DRIVE_DAY_KEY_COLUMNS, *measures]))
    )


def _compute_current_features(
    readings_df: DataFrame, measure: str, windows: Sequence[int]
) -> DataFrame:
    daily_df = readings_df.groupBy(*DRIVE_DAY_KEY_COLUMNS).agg(
        F.max(measure).alias(measure)
    )
    with_latest_date_df = daily_df.withColumn(
        "latest", F.max(_DATE_COLUMN).over(Window.partitionBy(*DRIVE_KEY_COLUMNS))
    )
    recent_df = with_latest_date_df.withColumn(
        "age", datediff("latest", _DATE_COLUMN)
    ).filter(col("age") <= lookback_days(windows))
    recent_values = sort_array(collect_list(struct(_DATE_COLUMN, measure)))
    features_df = latest_features(
        recent_df,
        [*DRIVE_KEY_COLUMNS, "latest"],
        "age",
        measure,
        windows,
        recent_days=recent_values,
    )
    return features_df.withColumnRenamed("latest", _DATE_COLUMN)


def _load_stored_values(
    store: TableStore, incoming_df: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the stored values to compare incoming rows with, and whether any incoming row is late.

    Each history row also stores the previous date and value, so earlier partitions need not be scanned.
    """
    if COUNTER_LATEST not in store:
        return incoming_df.limit(0), False
    latest_df = store.read(COUNTER_LATEST)
    late_df = incoming_df.join(
        latest_df.withColumnRenamed(_DATE_COLUMN, "latest"), _SERIES_KEY
    ).filter(col(_DATE_COLUMN) <= col("latest"))
    if (earliest_late_date := late_df.agg(F.min(_DATE_COLUMN)).first()[0]) is None:
        return latest_df, False
    history_df = store.read(COUNTER_DAYS, earliest_late_date)
    current_and_previous = array_compact(array(struct(_DATE_COLUMN, "value"), "before"))
    return (
        latest_df.union(history_df.select(*_SERIES_KEY, inline(current_and_previous))),
        True,
    )


def _compute_daily_transitions(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return daily values from each series' earliest incoming date on, with the previous date and value in ``before``.

    ``is_new`` flags transitions where either date has incoming data.
    """
    values_df = stored_df.withColumn("arrived", lit(False)).unionByName(
        incoming_df.withColumn("arrived", lit(True))
    )
    num_partitions = max(
        values_df.sparkSession.sparkContext.defaultParallelism,
        -(-values_df.count() // _VALUES_PER_TASK),
    )
    daily_df = (
        values_df.repartition(num_partitions, *_SERIES_KEY)
        .groupBy(*_SERIES_KEY, _DATE_COLUMN)
        .agg(F.max("value").alias("value"), bool_or("arrived").alias("arrived"))
    )
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy(_DATE_COLUMN)
    transitions_df = daily_df.withColumns(
        {
            "before": lag(struct(_DATE_COLUMN, "value")).over(series_window),
            "is_new": col("arrived")
            | lag("arrived", default=False).over(series_window),
            "is_latest": lead(_DATE_COLUMN).over(series_window).isNull(),
            "reached": bool_or("arrived").over(series_window),
        }
    )
    return transitions_df.filter("reached").drop("reached", "arrived")


def _stage_transitions(
    store: TableStore, steps: DataFrame, has_late_data: bool
) -> dict[str, Snapshot]:
    key_columns = [*_SERIES_KEY, _DATE_COLUMN]
    new_df = steps.filter("is_new").select(*key_columns, "value", "before")
    latest_df = steps.filter("is_latest").select(*key_columns, "value")
    alerts_df = new_df.filter(col("value") > col("before.value")).select(
        *key_columns,
        col(f"before.{_DATE_COLUMN}").alias("previous_date"),
        col("before.value").alias("previous_value"),
        col("value").alias("current_value"),
        try_subtract("value", "before.value").alias("increase"),
    )
    writes = {
        COUNTER_LATEST: lambda: store.stage_upsert(
            COUNTER_LATEST, latest_df, _SERIES_KEY
        ),
        COUNTER_DAYS: lambda: store.stage_append(
            COUNTER_DAYS, BY_MONTH.gather(new_df), BY_MONTH
        ),
        COUNTER_ALERTS: lambda: (
            store.stage_upsert(COUNTER_ALERTS, alerts_df, key_columns, replacing=new_df)
            if has_late_data
            else store.stage_append(
                COUNTER_ALERTS, BY_MONTH.gather(alerts_df), BY_MONTH
            )
        ),
    }
    return dict(zip(writes, run_concurrently(store.spark, *writes.values())))
