"""Tests for the raw, typed, clean and star telemetry layers, covering reruns and injected defects."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from fleetmart.errors import ValidationError
from fleetmart.plans.telemetry import clean, raw, star, typed, warehouse
from fleetmart.schemas.telemetry import STAGED_SCHEMA
from fleetmart.sources.csv_files import read_staged_csv, write_staged_csv
from fleetmart.sources.store import TableStore
from tests.builders import (
    LOADED,
    day,
    failure,
    make_dataframe,
    make_raw_failure,
    make_raw_reading,
    make_reading,
    make_staged_reading,
)
from tests.comparison import collect_row_counts

LATER_INGESTED_AT = LOADED + timedelta(microseconds=1)


def collect_non_passing_checks(report) -> dict:
    return {
        (row.table_name, row.test): row.failures
        for row in report.collect()
        if row.status != "PASS"
    }


def test_merge_is_atomic_and_idempotent(spark, store, monkeypatch):
    rows_before = collect_row_counts(
        store.write(
            "raw",
            make_dataframe(
                spark, "smart_raw", [make_raw_reading(2, r_5="1"), make_raw_reading(3)]
            ),
        )
    )
    staged_df = raw.deduplicate_staged_records(
        make_dataframe(
            spark,
            "smart_staged",
            [make_staged_reading(2, r_5="2"), make_staged_reading(4)],
        )
    )

    with monkeypatch.context() as patch:
        patch.setattr(store, "stage_upsert", lambda name, *_: store.tables()[name])
        with pytest.raises(ValidationError, match="1 loaded records are missing"):
            raw.merge_records(store, {"raw": staged_df})
    assert collect_row_counts(store.read("raw")) == rows_before

    raw.merge_records(store, {"raw": staged_df}, LATER_INGESTED_AT)
    merged_version = store.tables()["raw"]
    assert collect_row_counts(store.read("raw"), "source_row", "ingested_at") == {
        (2, LATER_INGESTED_AT): 1,
        (3, LOADED): 1,
        (4, LATER_INGESTED_AT): 1,
    }
    raw.merge_records(store, {"raw": staged_df})
    assert store.tables()["raw"] == merged_version


def test_correction_rewrites_only_affected_date_partition(spark, store):
    def make_batch(value: str):
        rows = [
            make_staged_reading(n, r_5=value if n == 4 else "1")
            | {"source_date": day(n % 3)}
            for n in range(12)
        ]
        return {
            "raw": raw.deduplicate_staged_records(
                make_dataframe(spark, "smart_staged", rows)
            )
        }

    raw.merge_records(store, make_batch("1"))
    files_before = set(store.read("raw").inputFiles())
    raw.merge_records(store, make_batch("2"))
    assert {
        uri.split("/")[-2] for uri in files_before ^ set(store.read("raw").inputFiles())
    } == {f"period={day(1)}"}
    assert store.read("raw").count() == 12


def test_rejects_conflicting_staged_records(spark):
    with pytest.raises(ValidationError, match="differing rows"):
        raw.deduplicate_staged_records(
            make_dataframe(
                spark,
                "smart_staged",
                [make_staged_reading(2, r_5="1"), make_staged_reading(2, r_5="2")],
            )
        )


def test_reads_only_staged_files_matching_name_pattern(spark, tmp_path):
    write_staged_csv(
        make_dataframe(spark, "smart_staged", [make_staged_reading(2)]),
        str(tmp_path / "stage"),
    )
    (tmp_path / "stage" / "notes.csv").write_text("not,a,staged\nfile")
    assert collect_row_counts(
        read_staged_csv(spark, str(tmp_path / "stage"), STAGED_SCHEMA)
    ) == {tuple(make_staged_reading(2).values()): 1}


def test_typed_load_processes_only_rows_after_high_water_mark(spark, store):
    def load(rows, **options):
        typed_df = typed.load_typed(
            store,
            typed.FAILURES_TABLE,
            {"raw": make_dataframe(spark, "failure_raw", rows)},
            **options,
        )
        return collect_row_counts(typed_df, "source_row", "failure_date")

    assert load([]) == {}
    assert load(
        [make_raw_failure(2, "2019-01-01"), make_raw_failure(3, "2019-01-01")]
    ) == {(2, day(0)): 1, (3, day(0)): 1}
    changed_rows = [
        make_raw_failure(2, None, ingested_at=LATER_INGESTED_AT),
        make_raw_failure(4, "2019-01-02"),
        make_raw_failure(5, "2019-01-02", ingested_at=LATER_INGESTED_AT),
    ]
    assert load(changed_rows) == {(2, None): 1, (3, day(0)): 1, (5, day(1)): 1}
    assert load(changed_rows, full_refresh=True) == {
        (2, None): 1,
        (4, day(1)): 1,
        (5, day(1)): 1,
    }

    store.write(
        typed.FAILURES_TABLE.name,
        store.read(typed.FAILURES_TABLE.name).drop("model_code"),
    )
    with pytest.raises(ValidationError, match="model_code"):
        load(changed_rows)


def test_malformed_records_parse_to_null_and_are_reported(spark, store):
    # Synthetic malformed JSON: truncated, not an object, single quotes, trailing commas, and empty.
    malformed_records = [
        '{"disk_id":"7","r_5":"3"',
        '[{"disk_id":"7"}]',
        "{'disk_id':'7'}",
        '{"disk_id":"7",,}',
        "",
    ]
    rows = [
        make_raw_reading(source_row) | {"raw_record": text}
        for source_row, text in enumerate(malformed_records)
    ]
    rows += [make_raw_reading(9, r_5="1e0", ds="00010101")] * 2
    typed_df = typed.load_typed(
        store, typed.READINGS_TABLE, {"raw": make_dataframe(spark, "smart_raw", rows)}
    )
    assert collect_row_counts(typed_df, "disk_id", "r_5") == {
        (None, None): 5,
        (1, Decimal(1)): 2,
    }
    report = typed.build_typed_test_report({typed.READINGS_TABLE: typed_df})
    assert {
        check: failures
        for (_, check), failures in collect_non_passing_checks(report).items()
    } == {
        "duplicate_silver_record_id": 1,
        **dict.fromkeys(["null_disk_id", "null_model_code", "null_date"], 5),
        **dict.fromkeys(
            ["date_out_of_range", "date_not_file_date", "unpaired_measure"], 2
        ),
    }


def test_rebuild_replaces_yearly_tables(spark, store):
    rows = [
        make_reading(1, day(-1), r_5=0),
        make_reading(1, day(0), r_2=1),
        make_reading(1, day(1), "KA7", r_241=1),
    ]
    clean.build_clean(store, make_dataframe(spark, "smart_readings", rows))
    assert {name: store.read(name).count() for name in store.tables()} == {
        "clean_all_years": 2,
        "clean_2018": 1,
        "clean_2019": 1,
        "quarantine": 1,
        "quarantine_2019": 1,
    }
    clean.build_clean(store, make_dataframe(spark, "smart_readings", rows[:1]))
    assert {name: store.read(name).count() for name in store.tables()} == {
        "clean_all_years": 1,
        "clean_2018": 1,
        "quarantine": 0,
    }


def test_clean_checks_detect_missing_changed_and_misrouted_rows(spark, store):
    rows = [
        make_reading(1, day(-1), r_5=0),
        make_reading(2, day(0), r_5=1),
        make_reading(3, day(0)),
    ]
    clean.build_clean(store, make_dataframe(spark, "smart_readings", rows))
    assert (
        collect_non_passing_checks(
            clean.clean_test_report(
                store, make_dataframe(spark, "smart_readings", rows)
            )
        )
        == {}
    )

    tables = store.tables()
    store.commit(
        {clean.CLEAN: tables[clean.QUARANTINE], clean.QUARANTINE: tables[clean.CLEAN]}
    )
    source_df = make_dataframe(
        spark,
        "smart_readings",
        [
            rows[0] | {"r_5": None, "n_5": Decimal(0)},
            *rows[1:],
            make_reading(4, day(0)),
        ],
    )
    assert collect_non_passing_checks(clean.clean_test_report(store, source_df)) == {
        (clean.CLEAN, "missing_from_outputs"): 2,
        (clean.CLEAN, "unexpected_in_outputs"): 1,
        (clean.CLEAN, "missing_from_years"): 1,
        (clean.CLEAN, "unexpected_in_years"): 1,
        (clean.CLEAN, "no_measure"): 1,
        (clean.QUARANTINE, "missing_from_outputs"): 2,
        (clean.QUARANTINE, "unexpected_in_outputs"): 2,
        (clean.QUARANTINE, "missing_from_years"): 1,
        (clean.QUARANTINE, "has_measure"): 2,
    }


@pytest.mark.parametrize(
    ("table", "build", "report"),
    [
        (clean.CLEAN, clean.build_clean, clean.clean_test_report),
        (clean.COHORT_TABLE, clean.build_cohort, clean.cohort_test_report),
    ],
)
def test_reports_row_dropped_during_yearly_write(
    spark, store, monkeypatch, table, build, report
):
    source_df = make_dataframe(
        spark,
        "smart_readings",
        [make_reading(disk_id, day(disk_id - 2), r_5=1) for disk_id in range(4)],
    )
    original_stage = store.stage
    monkeypatch.setattr(
        store,
        "stage",
        lambda name, df, *args: original_stage(name, df.filter("disk_id != 1"), *args),
    )
    build(store, source_df)
    assert collect_non_passing_checks(report(store, source_df)) == {
        (table, "missing_from_outputs"): 1,
        (table, "missing_from_years"): 1,
    }


def test_build_and_test_clean_reports_row_dropped_during_write(
    spark, store, monkeypatch
):
    source_df = make_dataframe(
        spark,
        "smart_readings",
        [make_reading(disk_id, day(disk_id - 2), r_5=1) for disk_id in range(4)],
    )
    original_stage = store.stage
    monkeypatch.setattr(
        store,
        "stage",
        lambda name, df, *args: original_stage(name, df.filter("disk_id != 1"), *args),
    )
    failed_checks = collect_non_passing_checks(
        clean.build_and_test_clean(store, source_df)
    )
    assert failed_checks == {
        (clean.CLEAN, "missing_from_outputs"): 1,
        (clean.CLEAN, "missing_from_years"): 1,
    }


def test_cohort_checks_detect_non_cohort_models(spark, store, monkeypatch):
    source_df = make_dataframe(
        spark,
        "smart_readings",
        [make_reading(1, day(0), model, r_5=1) for model in ("mc1", "KA7", None)],
    )
    with monkeypatch.context() as patch:
        patch.setattr(clean, "is_cohort", lambda: lit(True))
        clean.build_cohort(store, source_df)
    failed_checks = collect_non_passing_checks(
        clean.cohort_test_report(store, source_df)
    )
    expected_failures = ("other_model", "unexpected_in_outputs", "unexpected_in_years")
    assert failed_checks == {
        (clean.COHORT_TABLE, check): 2 for check in expected_failures
    }


def test_incremental_warehouse_build_matches_full_rebuild(spark, store, tmp_path):
    def make_record(
        source_row: int, day_offset: int, ingested_at=LOADED, **fields: str | None
    ) -> dict:
        fields = {
            "disk_id": str(source_row),
            "ds": f"{day(day_offset):%Y%m%d}",
            "r_5": "1",
        } | fields
        return make_raw_reading(source_row, ingested_at, **fields) | {
            "source_date": day(day_offset)
        }

    def build(target_store: TableStore, *batches: list[dict]):
        merged_df = make_dataframe(
            spark,
            "smart_raw",
            [*{row["source_row"]: row for batch in batches for row in batch}.values()],
        )
        failures_df = make_dataframe(
            spark, "failure_raw", [make_raw_failure(2, "2019-01-20")]
        )
        report = warehouse.build_warehouse(
            target_store, {"raw": merged_df}, {"labels": failures_df}, changes_only=True
        )
        tables = {
            name: collect_row_counts(target_store.read(name).drop("silver_loaded_at"))
            for name in target_store.tables()
        }
        return collect_non_passing_checks(report), tables

    initial_batch = [
        make_record(1, -5),
        make_record(2, 3),
        make_record(3, 3),
        make_record(4, 4, r_5=None),
        make_record(5, 5),
        make_record(6, 200),
    ]
    # Record 1 enters quarantine, 2 changes date, 3 changes model, 4 leaves quarantine, and 7 is new.
    update_batch = [
        make_record(1, -5, LATER_INGESTED_AT, r_5=None),
        make_record(2, 3, LATER_INGESTED_AT, ds="20190301"),
        make_record(3, 3, LATER_INGESTED_AT, model="KA7"),
        make_record(4, 4, LATER_INGESTED_AT),
        make_record(7, 400, LATER_INGESTED_AT),
    ]
    build(store, initial_batch)
    july_files = {
        uri
        for name in warehouse.TABLE_DATE_COLUMNS
        for uri in store.read(name).inputFiles()
        if "=2019-07-01" in uri
    }
    assert build(store, initial_batch, update_batch) == build(
        TableStore(spark, str(tmp_path / "rebuilt")), initial_batch, update_batch
    )
    assert july_files and july_files < {
        uri
        for name in warehouse.TABLE_DATE_COLUMNS
        for uri in store.read(name).inputFiles()
    }


def test_key_checks_detect_null_duplicate_and_missing_keys(spark):
    readings_df = make_dataframe(
        spark,
        "smart_readings",
        [make_reading(1, day(0), r_5=1), make_reading(2, day(0), "KA7", r_5=1)],
    )
    failures_df = make_dataframe(spark, "drive_failures", [failure(3, day(0))])
    summary = star.summarise_drives(readings_df, failures_df)
    lazy_tables = star.build_star_tables(readings_df, failures_df, summary)
    tables = {
        name: spark.createDataFrame(df.toArrow()) for name, df in lazy_tables.items()
    }
    tables[star.DRIVE_DIM] = tables[star.DRIVE_DIM].filter("disk_id = 1")
    for name in (star.DRIVE_DIM, star.DATE_DIM, star.EVENT_FACT):
        tables[name] = tables[name].union(tables[name])
    tables[star.COHORT_EVENT_FACT] = tables[star.COHORT_EVENT_FACT].withColumn(
        "failure_count", lit(2)
    )
    tables[star.DAILY_FACT] = tables[star.DAILY_FACT].withColumn(
        "smart_daily_key", lit(None).cast("string")
    )
    report = star.star_key_test_report(tables, summary).collect()
    assert len({row[:3] for row in report}) == len(report) == 32
    assert {row[:3]: row.failures for row in report if row.status == "FAIL"} == {
        (star.DATE_DIM, "unique", "date_key"): 1,
        (star.DATE_DIM, "unique", "full_date"): 1,
        (star.DRIVE_DIM, "unique", "ssd_key"): 1,
        (star.DRIVE_DIM, "unique_combination", "drive"): 1,
        (star.DRIVE_DIM, "covers_source", "readings"): 1,
        (star.DRIVE_DIM, "covers_source", "failures"): 1,
        (star.DAILY_FACT, "not_null", "smart_daily_key"): 2,
        (star.EVENT_FACT, "unique", "failure_event_key"): 1,
        (star.COHORT_EVENT_FACT, "accepted_values", "failure_count"): 1,
    }


def test_counts_orphaned_and_mismatched_fact_rows_with_stale_dimensions(spark):
    drive_days = [(1, 0), (1, 1), (1, 5), (1, 6), (2, 0)]
    readings_df = make_dataframe(
        spark,
        "smart_readings",
        [make_reading(disk_id, day(n)) for disk_id, n in drive_days],
    )
    dimension_source_df = readings_df.filter(
        (col("disk_id") == 1) & (col("observation_date") < day(2))
    )
    fact_df = readings_df.withColumn(
        "observation_date_key",
        expr("if(day(observation_date) > 2, 20190109, 20190101)"),
    )
    dimensions = star.build_dimensions(
        star.summarise_drives(
            dimension_source_df, make_dataframe(spark, "drive_failures", [])
        )
    )
    assert collect_row_counts(
        star.find_dimension_violations(fact_df, *dimensions.values())
    ) == Counter(
        [
            ("DATE_MISMATCH", 1, "MC1", 1, day(1), day(1)),
            ("ORPHAN_DATE_KEY", 1, "MC1", 2, day(5), day(6)),
            ("ORPHAN_DRIVE", 2, "MC1", 1, day(0), day(0)),
        ]
    )


def test_star_checks_detect_orphaned_foreign_keys(spark):
    rows = [
        make_reading(disk_id, day(offset), r_5=1, n_5=1)
        for disk_id, offset in [(1, 0), (1, 1), (2, 0), (2, 1), (3, 2)]
    ]
    readings_df = clean.clean_readings(make_dataframe(spark, "smart_readings", rows))
    failures_df = make_dataframe(spark, "drive_failures", [failure(3, day(1))])
    summary = star.summarise_drives(readings_df, failures_df)
    tables = star.build_star_tables(readings_df, failures_df, summary)
    tables[star.DATE_DIM] = tables[star.DATE_DIM].filter(col("full_date") != day(1))
    tables[star.DRIVE_DIM] = (
        tables[star.DRIVE_DIM]
        .filter("disk_id != 1")
        .withColumn("model_code", expr("if(disk_id = 3, 'KA7', 'MC1')"))
    )
    assert Counter(
        collect_non_passing_checks(star.build_star_test_report(tables, summary))
    ) == {
        (star.DAILY_FACT, "orphan_key"): 3,
        (star.COHORT_DAILY_FACT, "orphan_key"): 3,
        (star.EVENT_FACT, "orphan_key"): 1,
        (star.COHORT_EVENT_FACT, "orphan_key"): 1,
        (star.COHORT_DAILY_FACT, "other_model"): 1,
        (star.COHORT_EVENT_FACT, "other_model"): 1,
        (star.DATE_DIM, "date_gap"): 1,
    }
