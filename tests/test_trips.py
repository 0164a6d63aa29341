"""Tests for loading trip files and building the trip star schema. The corrupt files are synthetic."""

import re
from collections import Counter
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fleetmart.plans.trips import clean, load, queries, star
from fleetmart.schemas.trips import PICKUP_TIME_COLUMN, TRIP_FIELDS
from fleetmart.sources.landing import list_files
from tests.builders import (
    make_dataframe,
    write_landing_files,
    make_parquet_bytes,
    table,
    make_trip,
    write_tables,
)
from tests.comparison import get_physical_plan, collect_row_counts


def reference_load_trips(data_dir) -> list[dict]:
    """Load trip rows without Spark, skipping files that are already loaded, unreadable or fail type conversion."""
    converters = {
        "bigint": lambda value: int(
            Decimal(str(value)).to_integral_value(ROUND_HALF_UP)
        ),
        "double": lambda value: float(Decimal(str(value))),
    }
    loaded_files = pq.read_table(
        f"{data_dir}/trip_load_log.parquet", filters=[("status", "=", "SUCCESS")]
    )["source_file"].to_pylist()
    rows = []
    for file_name, content in (
        file.values()
        for file in pq.read_table(f"{data_dir}/trip_files.parquet").to_pylist()
    ):
        year, month = map(
            int, re.search(r"(\d{4})-(\d\d)\.parquet", file_name).groups()
        )
        try:
            source_table = pq.read_table(pa.BufferReader(content))
            rows += [
                {
                    field: (
                        None
                        if row.get(field) is None
                        else converters.get(data_type, lambda value: value)(row[field])
                    )
                    for field, data_type in TRIP_FIELDS.items()
                }
                | {
                    "_source_file": file_name,
                    "_source_year": year,
                    "_source_month": month,
                }
                for row in source_table.rename_columns(
                    [column.lower() for column in source_table.column_names]
                ).to_pylist()
                if file_name not in loaded_files
            ]
        except (pa.ArrowInvalid, InvalidOperation):
            continue
    return rows


def test_loaded_trips_match_reference(spark, test_data):
    input_dir = str(test_data / "sf0.01")
    loaded_df = queries.trip_files_load(spark, input_dir)
    assert collect_row_counts(loaded_df.drop("_loaded_at")) == Counter(
        tuple(row.values()) for row in reference_load_trips(input_dir)
    )
    assert len(collect_row_counts(loaded_df, "_loaded_at")) == 1


def test_incremental_star_update_matches_full_rebuild(
    spark, data_dir, stated, tmp_path
):
    existing_rows, zones = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("taxi_trips", "taxi_zones")
    )
    new_rows = [
        row | {"_loaded_at": datetime(2999, 1, 1)}
        for row in reference_load_trips(data_dir)
    ]
    fact_rows = stated(
        "trip_star_build",
        write_tables(tmp_path, taxi_trips=existing_rows + new_rows, taxi_zones=zones),
    ).to_pylist()
    summary = queries.trip_files_to_star(spark, data_dir).collect()
    assert new_rows and sum(row.raw_rows for row in summary) == len(
        existing_rows + new_rows
    )
    for row in summary:
        existing_in_month, new_in_month, facts_in_month = (
            [r for r in rows if (r["_source_year"], r["_source_month"]) == row[:2]]
            for rows in (existing_rows, new_rows, fact_rows)
        )
        assert row[2:] == pytest.approx(
            (
                len(existing_in_month + new_in_month),
                len(new_in_month),
                len(facts_in_month),
                sum(
                    None in (r["pickup_location_key"], r["dropoff_location_key"])
                    for r in facts_in_month
                ),
                sum(r["total_amount"] for r in facts_in_month),
                sum(r["trip_duration_minutes"] for r in facts_in_month),
            )
        )


def test_each_file_loads_atomically(store, tmp_path):
    pickup_time = datetime(2025, 1, 2, 3, 4, 5, 6)
    valid_bytes = make_parquet_bytes({"vendorid": range(3000)}, row_group_size=1000)
    files = {
        "drift_2025-01.parquet": make_parquet_bytes(
            {
                "Fare_Amount": [" 7.5", "1e1"],
                "VendorID": pa.array([2.5, -2.5]),
                "unknown": [[1], [2]],
                PICKUP_TIME_COLUMN: pa.array(
                    [pickup_time, None], pa.timestamp("ns", "UTC")
                ),
            }
        ),
        "types_2025-02.parquet": make_parquet_bytes(
            {
                "fare_amount": [Decimal("0.30")],
                "vendorid": ["1.49"],
                PICKUP_TIME_COLUMN: [date(2025, 2, 1)],
            }
        ),
        "foreign_2025-03.parquet": make_parquet_bytes({"other": [1]}),
        "empty_2025-04.parquet": make_parquet_bytes(
            {"vendorid": pa.array([], pa.int64())}
        ),
        "word_2025-05.parquet": make_parquet_bytes(
            {"fare_amount": ["1"] * 2500 + ["12,50"]}, row_group_size=1000
        ),
        "huge_2025-05.parquet": make_parquet_bytes(
            {"vendorid": pa.array([2**64 - 1], pa.uint64())}
        ),
        "cut_2025-06.parquet": valid_bytes[:-20],
        "torn_2025-06.parquet": valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:],
        "blank_2025-06.parquet": b"",
        "month_2025-13.parquet": valid_bytes,
    }
    outcomes_df = load.load_trip_files(
        store, write_landing_files(tmp_path / "landing", files)
    )
    assert {
        row.file_name.split("_")[0]: row.reason or row.outcome
        for row in outcomes_df.collect()
    } == {
        **dict.fromkeys(["drift", "types", "foreign", "empty"], "LOADED"),
        **dict.fromkeys(["word", "huge"], "BAD_VALUE"),
        **dict.fromkeys(["cut", "torn", "blank"], "UNREADABLE"),
        "month": "NO_PERIOD_IN_NAME",
    }
    assert collect_row_counts(
        store.read(load.RAW_TRIPS),
        "_source_month",
        "vendorid",
        "fare_amount",
        PICKUP_TIME_COLUMN,
    ) == Counter(
        [
            (1, 3, 7.5, pickup_time),
            (1, -3, 10.0, None),
            (2, 1, 0.3, datetime(2025, 2, 1)),
            (3, None, None, None),
        ]
    )
    assert collect_row_counts(
        store.read(load.LOAD_LOG), "source_month", "row_count"
    ) == Counter([(1, 2), (2, 1), (3, 1), (4, 0)])


def test_load_is_idempotent_when_interrupted_before_logging(
    store, tmp_path, monkeypatch
):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"a_2025-01.parquet": make_parquet_bytes({"vendorid": [1, 1]})},
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "stage_append", raise_interrupted)
        load.load_trip_files(store, landing_dir)
    assert not store.tables() and any(
        load.RAW_TRIPS in folder for folder in store.unused_folders()
    )
    assert [
        load.load_trip_files(store, landing_dir).first().outcome for _ in range(2)
    ] == ["LOADED", "SKIPPED"]
    assert (store.read(load.RAW_TRIPS).count(), store.read(load.LOAD_LOG).count()) == (
        2,
        1,
    )


def test_detects_schema_drift(spark, tmp_path):
    conforming_table = table("taxi_trips", [make_trip()]).select(list(TRIP_FIELDS))
    drifted_table = conforming_table.drop_columns(
        ["extra", "airport_fee", "tip_amount"]
    )
    for name in ("Zeta", "Tip_Amount", "alpha"):
        drifted_table = drifted_table.append_column(name, [["1"]])
    files = {
        "exact": make_parquet_bytes(
            conforming_table.rename_columns([name.upper() for name in TRIP_FIELDS])
        ),
        "reordered": make_parquet_bytes(
            conforming_table.select(sorted(TRIP_FIELDS))[:0]
        ),
        "drifted": make_parquet_bytes(drifted_table),
        "text": b"not Parquet",
    }
    assert collect_row_counts(
        load.detect_schema_drift(
            list_files(spark, write_landing_files(tmp_path, files))
        )
    ) == Counter(
        [
            ("exact", True, "", "", "", True, 1),
            ("reordered", True, "", "", "", False, 0),
            (
                "drifted",
                True,
                "airport_fee,extra",
                "alpha,zeta",
                "tip_amount",
                False,
                1,
            ),
            ("text", False, None, None, None, None, None),
        ]
    )


def test_star_checks_detect_key_violations(spark):
    trips_df = clean.clean_trips(
        make_dataframe(
            spark,
            "taxi_trips",
            [make_trip(), make_trip(vendorid=2, payment_type=None, pulocationid=5)],
        )
    )
    tables = star.build_star_tables(
        trips_df, make_dataframe(spark, "taxi_zones", [{"locationid": 1}])
    )
    tables["dim_vendor"] = tables["dim_vendor"].filter("vendor_key = 1")
    tables[star.TIME_DIM] = tables[star.TIME_DIM].union(tables[star.TIME_DIM])
    tables[star.TRIP_FACT] = tables[star.TRIP_FACT].withColumn(
        "date_key", lit(None).cast("int")
    )
    tables = {name: spark.createDataFrame(df.toArrow()) for name, df in tables.items()}
    assert collect_row_counts(
        star.build_star_test_report(tables, trips_df.limit(1)).filter(
            "status = 'FAIL'"
        ),
        "table_name",
        "test",
        "failures",
    ) == Counter(
        [
            ("dim_payment", "null_payment_key", 1),
            (star.TIME_DIM, "duplicate_time_key", 1),
            (star.TRIP_FACT, "orphan_vendor_key", 1),
            (star.TRIP_FACT, "orphan_date_key", 2),
            (star.TRIP_FACT, "lost_rows", -1),
        ]
    )


def test_date_range_read_prunes_clean_trip_and_fact_partitions(spark, store):
    in_range = [datetime(2025, 2, 10), datetime(2025, 3, 9, 23, 59, 59, 999999)]
    out_of_range = [
        datetime(2001, 1, 1),
        datetime(2025, 2, 9, 23, 59, 59),
        datetime(2025, 3, 10),
        datetime(2025, 4, 1),
    ]
    raw_trips = [
        make_trip(tpep_pickup_datetime=time, tpep_dropoff_datetime=time)
        for time in in_range + out_of_range
    ]
    star.build_trip_star(
        store,
        make_dataframe(spark, "taxi_trips", raw_trips),
        make_dataframe(spark, "taxi_zones", [{"locationid": 1}]),
    )
    expected_times = [time.replace(tzinfo=UTC) for time in in_range]
    for name, column, expected in (
        (clean.CLEAN_TRIPS, PICKUP_TIME_COLUMN, expected_times),
        (star.TRIP_FACT, "date_key", [20250210, 20250309]),
    ):
        df = store.read(name, date(2025, 2, 10), date(2025, 3, 9))
        assert collect_row_counts(df, column) == Counter((value,) for value in expected)
        assert re.search(r"PartitionFilters: \[[^]]*period", get_physical_plan(df))
        assert (store.read(name).count(), len(store.read(name).inputFiles())) == (6, 4)


def test_schema_check_covers_all_input_files(spark, data_dir):
    def read_row_count(content: bytes) -> int | None:
        try:
            return pq.read_metadata(pa.BufferReader(content)).num_rows
        except pa.ArrowInvalid:
            return None

    files = pq.read_table(f"{data_dir}/trip_files.parquet").to_pylist()
    expected = Counter(
        (file["file_name"], read_row_count(file["file_bytes"])) for file in files
    )
    assert (
        collect_row_counts(
            queries.trip_file_schema_check(spark, data_dir), "file_name", "row_count"
        )
        == expected
    )


def test_star_report_flags_only_null_payment_key(spark, tmp_path):
    trips = [make_trip(), make_trip(vendorid=2, payment_type=None)]
    input_dir = write_tables(tmp_path, taxi_trips=trips, taxi_zones=[{"locationid": 1}])
    report_df = queries.trip_star_test_report(spark, input_dir)
    assert collect_row_counts(report_df.filter("status != 'PASS'")) == {
        ("dim_payment", "null_payment_key", 1, "FAIL"): 1
    }
