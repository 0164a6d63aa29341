"""Builders for small synthetic source rows, files and tables. Many are intentionally invalid."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetmart.schemas.telemetry import MEASURES, READING_FIELDS
from fleetmart.schemas.trips import TRIP_FIELDS, TRIP_LINEAGE

TEXT = pa.string()
LONG = pa.int64()
INSTANT = pa.timestamp("us", "UTC")
CLOCK = pa.timestamp("us")
_ARROW_TYPES = {
    "bigint": LONG,
    "int": pa.int32(),
    "double": pa.float64(),
    "string": TEXT,
    "timestamp_ntz": CLOCK,
}
_SOURCE_KEY_FIELDS = {"source_archive": TEXT, "source_file": TEXT, "source_row": LONG}
_LINEAGE_FIELDS = _SOURCE_KEY_FIELDS | {"source_date": pa.date32()}
_RAW_FIELDS = _LINEAGE_FIELDS | {
    "source_sha256": TEXT,
    "raw_record": TEXT,
    "ingested_at": INSTANT,
}
_FIELDS_BY_TABLE = {
    "smart_readings": {
        "disk_id": LONG,
        "observation_date": pa.date32(),
        "model_code": TEXT,
        **dict.fromkeys(MEASURES, pa.decimal128(38, 6)),
        **_LINEAGE_FIELDS,
        "ingested_at": INSTANT,
    },
    "drive_failures": {
        "disk_id": LONG,
        "model_code": TEXT,
        "failure_at": CLOCK,
        **_SOURCE_KEY_FIELDS,
        "ingested_at": INSTANT,
    },
    "smart_raw": _RAW_FIELDS,
    "failure_raw": _RAW_FIELDS,
    "smart_staged": _LINEAGE_FIELDS | dict.fromkeys(READING_FIELDS, TEXT),
    "drive_archives": {"archive_name": TEXT, "dataset": TEXT, "zip_bytes": pa.binary()},
    "taxi_trips": {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in (TRIP_FIELDS | TRIP_LINEAGE).items()
    },
    "trip_files": {"file_name": TEXT, "file_bytes": pa.binary()},
    "trip_load_log": {
        "source_file": TEXT,
        "source_year": pa.int32(),
        "source_month": pa.int32(),
        "loaded_at": CLOCK,
        "row_count": LONG,
        "status": TEXT,
    },
    "taxi_zones": {
        "locationid": LONG,
        "borough": TEXT,
        "zone_name": TEXT,
        "service_zone": TEXT,
    },
}
SCHEMAS = {name: pa.schema(columns) for name, columns in _FIELDS_BY_TABLE.items()}

LOADED = datetime(2020, 1, 2, 23, 30, tzinfo=UTC)
_row_numbers = count(2)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2019-01-01."""
    return date(2019, 1, 1) + timedelta(offset)


def table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[table_name])


def make_dataframe(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(table(table_name, rows))


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every source table as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_reading(
    disk_id, observation_date, model="MC1", source_date=None, **measures
) -> dict:
    source_date = source_date or observation_date or day(0)
    return {
        "disk_id": disk_id,
        "observation_date": observation_date,
        "model_code": model,
        **{
            name: None if value is None else Decimal(str(value))
            for name, value in measures.items()
        },
        **_make_lineage(next(_row_numbers), source_date),
        "ingested_at": LOADED,
    }


def failure(disk_id, failure_date: date | None, model="MC1") -> dict:
    failure_at = failure_date and datetime(
        failure_date.year, failure_date.month, failure_date.day, 23, 59, 59
    )
    return {
        "disk_id": disk_id,
        "model_code": model,
        "failure_at": failure_at,
        **_make_lineage(next(_row_numbers)),
        "ingested_at": LOADED,
    }


def raw_record(fields: dict) -> dict:
    """Return the canonical JSON of string fields and its SHA-256 hash, using Python's own JSON encoder."""
    canonical_json = json.dumps(
        {k: v or None for k, v in fields.items()},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    return {
        "source_sha256": hashlib.sha256(canonical_json.encode()).hexdigest(),
        "raw_record": canonical_json,
    }


def make_text_fields(**fields: str | None) -> dict:
    return (
        dict.fromkeys(READING_FIELDS)
        | {"disk_id": "1", "ds": "20190101", "model": "MC1"}
        | fields
    )


def make_raw_reading(
    row_number: int, ingested_at: datetime = LOADED, **fields: str | None
) -> dict:
    return (
        _make_lineage(row_number)
        | raw_record(make_text_fields(**fields))
        | {"ingested_at": ingested_at}
    )


def make_raw_failure(
    row_number: int,
    failure_time: str | None,
    disk_id: str = "1",
    ingested_at: datetime = LOADED,
) -> dict:
    record = raw_record(
        {"model": "MC1", "failure_time": failure_time, "disk_id": disk_id}
    )
    return (
        _make_lineage(row_number)
        | record
        | {"source_date": None, "ingested_at": ingested_at}
    )


def make_staged_reading(row_number: int, **fields: str | None) -> dict:
    return _make_lineage(row_number) | make_text_fields(**fields)


def make_trip(**overrides) -> dict:
    defaults = {
        name: {"bigint": 1, "double": 2.5, "string": "N"}.get(sql_type)
        for name, sql_type in TRIP_FIELDS.items()
    }
    timestamps = {
        "tpep_pickup_datetime": datetime(2025, 3, 9, 2, 0, 59),
        "tpep_dropoff_datetime": datetime(2025, 3, 9, 2, 1, 1),
    }
    lineage = {
        "_source_file": "test_2025-03.parquet",
        "_source_year": 2025,
        "_source_month": 3,
    }
    return (
        defaults
        | timestamps
        | lineage
        | {"_loaded_at": datetime(2025, 4, 1)}
        | overrides
    )


def make_daily_csv(*records: dict) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, READING_FIELDS)
    writer.writeheader()
    writer.writerows(make_text_fields(**record) for record in records)
    return buffer.getvalue().encode()


def make_zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def make_parquet_bytes(columns: dict | pa.Table, **options) -> bytes:
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), buffer, **options)
    return buffer.getvalue().to_pybytes()


def write_landing_files(landing_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    return str(landing_dir)


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return rows that exercise the jobs' edge cases, keyed by source table."""
    rng = random.Random(7)
    drive_keys = [
        (disk_id, model)
        for disk_id in (None, -1, 2**62)
        for model in ("MC1", "Mc1", " MC1", "", None, 'é, "b"')
    ]
    readings = [
        make_reading(
            disk_id,
            observation_date,
            model,
            **{
                name: rng.choice([None, 0, -2.5, 0.000001, 7])
                for name in rng.sample(MEASURES, 60)
            },
        )
        for disk_id, model in drive_keys
        for observation_date in (None, day(-1), day(0), day(3), day(365))
    ]
    readings += [
        make_reading(900, day(offset), r_5=offset, n_5=100 - offset, r_199=offset % 3)
        for offset in (-59, -30, -29, -14, -13, -7, -6, 0, 1, 62)
    ]
    readings += [
        make_reading(901, day(2), r_5=value, n_5=1)
        for value in (1, 1, 0, 0, None, None, 3)
    ]
    readings += [
        make_reading(902, day(2), r_5=1, n_5=1),
        make_reading(902, day(2), r_5=2),
        make_reading(902, day(3), r_2=1, n_2=1),
    ]
    readings += [make_reading(903, day(offset), r_241=1, n_241=1) for offset in (0, 5)]
    readings += [make_reading(904, day(340), r_5=1, n_5=1)]
    failures = [
        failure(900, day(31)),
        failure(900, day(31)),
        failure(900, day(1), "mc1"),
        failure(904, day(300)),
    ]
    failures += [
        failure(None, day(364)),
        failure(-1, None),
        failure(-1, day(0), ""),
        failure(None, None, None),
    ]
    trips = [
        make_trip(total_amount=0.0),
        make_trip(total_amount=-0.0, passenger_count=None),
        *(
            make_trip(
                vendorid=None, pulocationid=None, payment_type=code, ratecodeid=77
            )
            for code in (None, 42, 41)
        ),
        make_trip(dolocationid=999, store_and_fwd_flag="é"),
        make_trip(dolocationid=999, store_and_fwd_flag="z"),
        make_trip(
            dolocationid=999,
            store_and_fwd_flag="a",
            _loaded_at=datetime(2025, 5, 1),
            _source_month=4,
        ),
        make_trip(
            tpep_pickup_datetime=datetime(2025, 3, 8, 23, 59, 59, 999999),
            pulocationid=900,
            tip_amount=None,
        ),
        make_trip(
            tpep_pickup_datetime=datetime(2025, 3, 9, 2, 1, 1),
            pulocationid=901,
            payment_type=None,
        ),
        *(
            make_trip(**{name: invalid_value})
            for name in ("trip_distance", "fare_amount", "total_amount")
            for invalid_value in (None, float("nan"), -0.01)
        ),
        make_trip(tpep_dropoff_datetime=None, fare_amount=-1.0),
    ]
    log_entry = {
        "source_file": "other_2024-01.parquet",
        "source_year": 2024,
        "source_month": 1,
        "loaded_at": datetime(2024, 2, 1),
    }
    return {
        "smart_readings": readings,
        "drive_failures": failures,
        "smart_raw": [
            make_raw_reading(2, r_5="1"),
            make_raw_reading(3, r_5="2", r_12="3"),
            make_raw_reading(4, r_2="5", model=" mc1\t", ds="20190229", disk_id="-2.5"),
            make_raw_reading(5)
            | {"raw_record": '{"disk_id":"7","model":"MC1","r_5":"3'},
            make_raw_reading(6) | {"raw_record": '{"r_5":"4"}'},
        ],
        "smart_staged": [
            make_staged_reading(2, r_5="1", r_9=""),
            make_staged_reading(3, r_12="3"),
            make_staged_reading(3, r_12="3"),
            make_staged_reading(
                7,
                model=' a,"b"\\\r\n\t😀 ',
                r_1="\r",
                r_5="\\",
                r_9='"',
                r_12=" ",
                n_1="null",
                n_232="last\r",
            ),
        ],
        "failure_raw": [
            make_raw_failure(2, "2019-03-10T02:30"),
            make_raw_failure(3, "2019-02-29"),
            make_raw_failure(4, "2019-01-01 10:00:00Z"),
        ],
        "taxi_trips": trips,
        "trip_load_log": [
            log_entry | {"status": status}
            for status in ("SUCCESS", "SUCCESS", "success", "FAILED")
        ],
        "taxi_zones": [
            {
                "locationid": 900,
                "borough": " N/A ",
                "zone_name": 'Quai "Sud", Île\nBas',
                "service_zone": "",
            },
            {"locationid": 901},
        ],
    }


def _make_lineage(row_number: int, source_date: date = day(0)) -> dict:
    return {
        "source_archive": "test.zip",
        "source_file": f"{source_date:%Y%m%d}.csv",
        "source_row": row_number,
        "source_date": source_date,
    }
