"""Tests for streaming jobs with late-arriving data, duplicates and restarts."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fleetmart.plans.telemetry.clean import CLEAN, QUARANTINE
from fleetmart.streaming import series, telemetry, trips
from fleetmart.streaming.feed import ParquetStreamSource
from tests.builders import (
    day,
    make_dataframe,
    make_raw_reading,
    make_reading,
    table,
    make_trip,
    write_tables,
)
from tests.comparison import assert_same_table, collect_row_counts


@pytest.fixture
def deliver(store, tmp_path):
    """Return a helper that runs a streaming job once per input batch.

    After each run, the last checkpoint commit marker is deleted to simulate a crash just after the sink commit.
    """

    def run_job(job, batches: list[pa.Table]) -> None:
        source_dir = tmp_path / "feed"
        source_dir.mkdir(exist_ok=True)
        for batch in batches:
            pq.write_table(
                batch, source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
            )
            query = job(store, ParquetStreamSource(str(source_dir)))
            query.awaitTermination()
            for commit_marker in Path(store.root.removeprefix("file:")).glob(
                f"_streams/*/commits/*{query.lastProgress.batchId}*"
            ):
                commit_marker.unlink()

    return run_job


def test_routing_writes_each_row_exactly_once(store, deliver):
    batches = [
        [make_raw_reading(2, r_5="1"), make_raw_reading(3, r_5="1")],
        [make_raw_reading(4, r_2="1"), make_raw_reading(5, r_5="0")],
    ]
    deliver(telemetry.route_raw_stream, [table("smart_raw", rows) for rows in batches])
    assert collect_row_counts(store.read(CLEAN), "source_row") == Counter(
        [(2,), (3,), (5,)]
    )
    assert collect_row_counts(store.read(QUARANTINE), "source_row") == {(4,): 1}


@pytest.mark.parametrize(
    ("job", "result", "statement"),
    [
        (
            series.track_current_features,
            series.CURRENT_FEATURES,
            "stream_rolling_features",
        ),
        (
            telemetry.monitor_delivery,
            telemetry.DELIVERY_MONITOR,
            "stream_lateness_monitor",
        ),
    ],
)
def test_stream_matches_batch_with_late_and_duplicate_readings(
    store, deliver, stated, tmp_path, job, result, statement
):
    batches = [
        [
            make_reading(1, day(0), r_5=1),
            make_reading(1, day(58), r_5=2),
            make_reading(2, day(0), r_5=4),
            make_reading(3, day(0)),
        ],
        [
            make_reading(1, day(58), r_5=5),
            make_reading(1, day(60)),
            make_reading(1, day(1), r_5=3),
            make_reading(2, day(-90), r_5=9),
        ],
    ]
    deliver(job, [table("smart_readings", rows) for rows in batches])
    expected = stated(
        statement,
        write_tables(tmp_path / "all", smart_readings=batches[0] + batches[1]),
    )
    assert_same_table(store.read(result).drop("recent_days").toArrow(), expected)


def test_late_readings_update_and_retract_alerts(store, deliver):
    def ingest_and_collect_alerts(*readings: tuple[int, int | None]) -> Counter:
        deliver(
            series.track_counter_jumps,
            [
                table(
                    "smart_readings",
                    [
                        make_reading(1, day(offset), r_5=value)
                        for offset, value in readings
                    ],
                )
            ],
        )
        return collect_row_counts(
            store.read(series.COUNTER_ALERTS),
            "previous_date",
            "observation_date",
            "increase",
        )

    assert ingest_and_collect_alerts((0, 1), (1, 1), (9, 4), (20, 6)) == Counter(
        [(day(1), day(9), Decimal(3)), (day(9), day(20), Decimal(2))]
    )
    assert ingest_and_collect_alerts((5, 5), (7, None), (20, 2), (20, 7)) == Counter(
        [(day(1), day(5), Decimal(4)), (day(9), day(20), Decimal(3))]
    )


def test_only_late_readings_scan_history_starting_from_their_month(
    store, deliver, monkeypatch
):
    def ingest_readings(*readings: tuple[int, int]) -> None:
        deliver(
            series.track_counter_jumps,
            [
                table(
                    "smart_readings",
                    [
                        make_reading(1, day(offset), r_5=value)
                        for offset, value in readings
                    ],
                )
            ],
        )

    ingest_readings((0, 1), (100, 2))
    original_read, read_calls = store.read, []
    monkeypatch.setattr(
        store, "read", lambda *args: read_calls.append(args) or original_read(*args)
    )
    ingest_readings((101, 3))
    assert not [
        name
        for name, *_ in read_calls
        if name != series.COUNTER_LATEST and "counter_latest/" not in str(name)
    ]
    ingest_readings((90, 2))
    assert (series.COUNTER_DAYS, day(90)) in read_calls
    alerts = collect_row_counts(
        original_read(series.COUNTER_ALERTS), "previous_date", "observation_date"
    )
    assert alerts == Counter([(day(0), day(90)), (day(100), day(101))])


def test_trips_are_deduplicated_within_and_across_batches(spark, store, deliver):
    zones_df = make_dataframe(
        spark, "taxi_zones", [{"locationid": 1, "borough": "North"}]
    )
    batches = [
        [make_trip(), make_trip(), make_trip(vendorid=None, total_amount=0.0)],
        [
            make_trip(tip_amount=9.0),
            make_trip(vendorid=None, total_amount=-0.0),
            make_trip(pulocationid=None),
            make_trip(vendorid=7, fare_amount=-1.0),
        ],
    ]
    deliver(
        lambda *args: trips.aggregate_trip_stream(*args, zones_df),
        [table("taxi_trips", rows) for rows in batches],
    )
    totals_df = store.read(trips.DAILY_TRIP_TOTALS)
    assert collect_row_counts(
        totals_df, "pickup_borough", "trip_count", "total_amount"
    ) == {("North", 2, 2.5): 1, (None, 1, 2.5): 1}


def test_replay_splits_all_rows_into_multiple_batches(spark):
    source = ParquetStreamSource.replay(spark.range(1000, numPartitions=1))
    replayed_df = spark.read.parquet(source.folder)
    assert (
        replayed_df.count() == 1000
        and len(replayed_df.inputFiles()) > 2 * source.files_per_batch
    )
