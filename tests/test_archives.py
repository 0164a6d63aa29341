"""Tests for ZIP archive validation and ingestion. The corrupt files are synthetic."""

import io
import re
import zipfile
from collections import Counter
from contextlib import suppress
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from fleetmart.errors import ValidationError
from fleetmart.plans.telemetry import queries, raw
from fleetmart.schemas.telemetry import DATASETS, FAILURE_DATASET
from fleetmart.sources import archives
from tests.builders import (
    make_daily_csv,
    write_landing_files,
    raw_record,
    make_zip_bytes,
)
from tests.comparison import collect_row_counts

HEADER = b"model,failure_time,disk_id"
SMART_2019_DATASET = DATASETS["smart_2019"]
CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*+)"|(?!")((?:(?!\r\n)[^,\n])*))(,|\r?\n|\Z)'
)


def reference_parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV records with a regular expression, returning None if the quoting is malformed."""
    records, fields, position = [], [], 0
    while position < len(text) or fields:
        if not (match := CSV_FIELD_PATTERN.match(text, position)):
            return None
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        position = match.end()
        if match[3] != ",":
            records, fields = [*records, fields], []
    return records


def reference_validate_csv(content: bytes, header: tuple[str, ...]) -> tuple[str, list]:
    try:
        records = reference_parse_csv(content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return "BAD_ENCODING", []
    if records is None:
        return "BAD_QUOTING", []
    if records[:1] != [list(header)]:
        return "BAD_HEADER", []
    if any(len(record) != len(header) for record in records):
        return "FIELD_COUNT", []
    return "OK" if records[1:] else "NO_ROWS", [
        dict(zip(header, record)) for record in records[1:]
    ]


def reference_parse_file_date(name: str) -> date | None:
    with suppress(ValueError):
        return (
            datetime.strptime(name[:-4], "%Y%m%d").date() if len(name) == 12 else None
        )
    return None


def reference_read_members(archive: dict) -> list[tuple]:
    """Return (path, day, verdict, records) for each non-hidden CSV member of the archive."""
    dataset = DATASETS[archive["dataset"]]
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
    except zipfile.BadZipFile:
        return [("", None, "BAD_ARCHIVE", [])]
    dates_by_path = {}
    for path in zip_file.namelist():
        *_, name = parts = path.split("/")
        if name.lower().endswith(".csv") and not any(
            part == "__MACOSX" or part.startswith(".") for part in parts
        ):
            dates_by_path[path] = (
                reference_parse_file_date(name) if dataset.dated else None
            )
    members = []
    date_counts = Counter(dates_by_path.values())
    for path, day in dates_by_path.items():
        filename_error = (
            "UNDATED"
            if dataset.dated and not day
            else "DUPLICATE" if date_counts[day] > 1 else None
        )
        members.append(
            (
                path,
                day,
                *(
                    (filename_error, [])
                    if filename_error
                    else reference_validate_csv(zip_file.read(path), dataset.header)
                ),
            )
        )
    return members


def reference_load_archives(
    data_dir, datasets, start=date.min, end=date.max
) -> list[dict]:
    table = pq.read_table(
        f"{data_dir}/drive_archives.parquet", filters=[("dataset", "in", datasets)]
    )
    rows = []
    for archive in table.to_pylist():
        selected = [
            member
            for member in reference_read_members(archive)
            if not member[1] or start <= member[1] <= end
        ]
        if all(verdict == "OK" for _, _, verdict, _ in selected):
            rows += [
                {
                    "source_archive": archive["archive_name"],
                    "source_file": path,
                    "source_row": row_number,
                    "source_date": day,
                }
                | raw_record(record)
                for path, day, _, records in selected
                for row_number, record in enumerate(records, start=2)
            ]
    return rows


def test_verdicts_match_reference(spark, test_data):
    expected = Counter(
        (archive["archive_name"], path, day, verdict, len(records) or None)
        for archive in pq.read_table(
            test_data / "sf0.1/drive_archives.parquet"
        ).to_pylist()
        for path, day, verdict, records in reference_read_members(archive)
    )
    assert len({row[3] for row in expected}) > 6
    assert (
        collect_row_counts(
            queries.archive_contract_check(spark, str(test_data / "sf0.1"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("query", "selection"),
    [
        (queries.telemetry_archive_ingest, (["smart_2018", "smart_2019"],)),
        (queries.failure_archive_ingest, (["failure_labels"],)),
        (
            queries.archive_backfill,
            (["smart_2019"], date(2019, 3, 1), date(2019, 3, 7)),
        ),
    ],
)
def test_ingested_records_match_reference(spark, test_data, query, selection):
    input_dir = str(test_data / "sf0.01")
    expected = Counter(
        tuple(row.values()) for row in reference_load_archives(input_dir, *selection)
    )
    assert expected and collect_row_counts(query(spark, input_dir)) == expected


def test_most_severe_error_determines_member_verdict(spark, tmp_path):
    cases = {
        b"\xef\xbb\xbf" + HEADER + b'\r\n"a,""b""\r\nc",x"y,1': ("OK", 1),
        b'"model",failure_time,disk_id\n,,\na\rb,\0,'
        + b"9" * 300_000
        + b"\n": ("OK", 2),
        HEADER + b"\n": ("NO_ROWS", None),
        b"": ("BAD_HEADER", None),
        b"Model,failure_time,disk_id\na,b\n": ("BAD_HEADER", None),
        HEADER + b"\na,b,c\n\n": ("FIELD_COUNT", None),
        b'wrong\n"a"b,c,d\n': ("BAD_QUOTING", None),
        HEADER + b'\na,b,"c': ("BAD_QUOTING", None),
        HEADER
        + b'\n"a"b,c,d\n'
        + b"a,b,c\n" * 300_000
        + b"\xff": ("BAD_ENCODING", None),
    }
    files = {
        f"failure_labels/{index}.zip": make_zip_bytes({"labels.csv": content})
        for index, content in enumerate(cases)
    }
    verdicts = (
        raw.check_archives(spark, write_landing_files(tmp_path, files))
        .orderBy("archive_name")
        .collect()
    )
    assert [(row.verdict, row.row_count) for row in verdicts] == list(cases.values())


def test_members_are_filtered_and_dated_by_filename(spark, tmp_path):
    valid_csv = make_daily_csv({})
    names = [
        "a/20190101.CSV",
        "b/20190101.csv",
        "20190102.csv",
        "20190230.csv",
        "x20190103.csv",
    ]
    ignored_names = [
        "__MACOSX/20190102.csv",
        "a/.20190102.csv",
        ".trash/20190102.csv",
        "20190102.txt",
    ]
    zip_to_corrupt = make_zip_bytes(
        {"20190101.csv": valid_csv, "20190102.csv": make_daily_csv({"model": "FLIP"})},
        zipfile.ZIP_STORED,
    )
    files = {
        "smart_2019/_odd name %20.zip": make_zip_bytes(
            dict.fromkeys([*names, *ignored_names], valid_csv)
        ),
        "smart_2019/empty.zip": b"",
        "smart_2019/flipped.zip": zip_to_corrupt.replace(b"FLIP", b"FLOP"),
        "smart_2019/no_members.zip": make_zip_bytes({}),
        "unknown/ignored.zip": b"",
    }
    verdicts = raw.check_archives(spark, write_landing_files(tmp_path, files))
    assert collect_row_counts(
        verdicts, "archive_name", "member_path", "verdict"
    ) == Counter(
        [
            *(
                ("_odd name %20.zip", *pair)
                for pair in zip(
                    names, ["DUPLICATE", "DUPLICATE", "OK", "UNDATED", "UNDATED"]
                )
            ),
            ("empty.zip", "", "BAD_ARCHIVE"),
            ("flipped.zip", "", "BAD_ARCHIVE"),
        ]
    )


def test_large_member_is_split_across_partitions(spark, tmp_path):
    records = [
        [f"model\n{n}" if n % 7 == 0 else "MC1", "", str(n)] for n in range(2, 3000)
    ]
    lines = [
        f'"{model}",,{n}' if "\n" in model else f"{model},,{n}"
        for model, _, n in records
    ]
    landing_dir = write_landing_files(
        tmp_path,
        {
            "failure_labels/a.zip": make_zip_bytes(
                {"labels.csv": HEADER + b"\n" + "\r\n".join(lines).encode()}
            )
        },
    )
    members = archives.list_members(
        archives.list_archives(spark, landing_dir, [FAILURE_DATASET])
    )
    contents = archives.read_archive_csv(
        members, [FAILURE_DATASET], large_member=3000, block_chars=1000
    )
    rows = (
        contents.withColumn("task", spark_partition_id())
        .filter("verdict IS NULL")
        .collect()
    )
    assert sorted((row.record_number, row.fields) for row in rows) == list(
        enumerate(records, start=2)
    )
    assert len({row.task for row in rows}) > 1
    assert collect_row_counts(
        archives.check_csv_contract(contents), "verdict", "row_count"
    ) == {("OK", len(records)): 1}


def test_unquoted_csv_is_emitted_in_whole_blocks():
    stream = io.StringIO("a,b\r\n" * 1000, newline="\n")
    parts = list(archives._parse_member(stream, 2498))
    assert [(part["record_number"], part.get("verdict")) for part in parts] == [
        (1, None),
        (501, None),
        (1000, "OK"),
    ]


def test_backfill_reads_only_selected_dates_and_preserves_others(store, tmp_path):
    daily_files = {
        f"2019030{n}.csv": make_daily_csv({"r_5": "1"}, {"r_5": "1"}) for n in (1, 2, 3)
    }
    raw.ingest_archives(
        store,
        write_landing_files(
            tmp_path / "first", {"smart_2019/a.zip": make_zip_bytes(daily_files)}
        ),
        [SMART_2019_DATASET],
    )
    before = collect_row_counts(store.read(SMART_2019_DATASET.raw_table))

    updated_files = daily_files | {
        "20190302.csv": make_daily_csv({"r_5": "1"}, {"r_5": "2"}),
        "20190303.csv": make_daily_csv({"model": "FLIP"}),
    }
    files = {
        "smart_2019/a.zip": make_zip_bytes(updated_files, zipfile.ZIP_STORED).replace(
            b"FLIP", b"FLOP"
        ),
        "smart_2019/elsewhere.zip": make_zip_bytes(
            {"20190401.csv": make_daily_csv({})}
        ),
        "smart_2019/undated.zip": make_zip_bytes(
            {"20190302.csv": make_daily_csv({}), "summary.csv": b""}
        ),
        "failure_labels/labels.zip": make_zip_bytes(
            {"labels.csv": HEADER + b"\nMC1,2018-01-01,1"}
        ),
    }
    backfill_date = date(2019, 3, 2)
    report = raw.ingest_archives(
        store,
        write_landing_files(tmp_path / "second", files),
        [SMART_2019_DATASET, FAILURE_DATASET],
        backfill_date,
        backfill_date,
    )

    after = collect_row_counts(store.read(SMART_2019_DATASET.raw_table))
    assert (
        [row[:3] for row in after - before]
        == [row[:3] for row in before - after]
        == [("a.zip", "20190302.csv", 3)]
    )
    expected_rejections = {
        ("elsewhere.zip", "NO_SELECTED_MEMBER"): 1,
        ("undated.zip", "UNDATED"): 1,
    }
    assert (
        collect_row_counts(report.rejected, "archive_name", "reason")
        == expected_rejections
    )
    assert collect_row_counts(report.loaded_days) == {
        ("smart_2019", backfill_date, 1, 2): 1,
        ("failure_labels", None, 1, 1): 1,
    }


def test_rejects_reversed_date_range(store, tmp_path):
    with pytest.raises(ValidationError, match="after its end"):
        raw.ingest_archives(
            store,
            str(tmp_path),
            [SMART_2019_DATASET],
            date(2019, 3, 2),
            date(2019, 3, 1),
        )
