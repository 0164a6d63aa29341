"""Tests that clean-layer routing can be JIT-compiled and that source reconciliation compares undecoded bytes."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from fleetmart.plans.telemetry import clean
from fleetmart.plans.telemetry.queries import clean_layer_test_report
from fleetmart.schemas.telemetry import RETAINED_MEASURES
from fleetmart.sources.relations import read_table, read_undecoded
from tests.builders import day, make_reading, write_tables
from tests.comparison import collect_row_counts
from tests.test_scaling import capture_physical_plans


@pytest.fixture
def folder(tmp_path) -> str:
    rows = [
        make_reading(1, day(-1), r_5=-1),
        make_reading(2, day(0), r_5=2**70, n_5=0),
        make_reading(None, day(0)),
    ]
    return write_tables(tmp_path, smart_readings=[*rows, rows[0]])


def collect_failure_counts(report_df) -> dict:
    return {
        (row.table_name, row.test): row.failures
        for row in report_df.collect()
        if row.failures
    }


def test_valid_tables_reconcile_with_one_binary_measure_scan_per_table(spark, folder):
    reports = []
    plans = capture_physical_plans(
        spark, lambda: reports.append(clean_layer_test_report(spark, folder))
    )
    assert collect_row_counts(reports[0], "status", "failures") == {("PASS", 0): 10}
    scans = re.findall("ReadSchema: .*", plans)
    assert sum("decimal" in scan for scan in scans) == 1
    assert sum(scan.count(":binary") == len(RETAINED_MEASURES) for scan in scans) == 3


def test_reconciliation_detects_smallest_measure_change_and_misrouted_row(
    spark, store, folder, monkeypatch
):
    original_stage = store.stage
    corruptions = {
        "n_5": when(col("n_5") == 0, Decimal("0.000001")).otherwise(col("n_5")),
        "destination": lit(clean.CLEAN),
    }
    readings_df, undecoded_df = (
        read(spark, folder, "smart_readings") for read in (read_table, read_undecoded)
    )

    def run_with_corrupted_column(column: str) -> dict:
        def stage_corrupted(name, df, *args):
            return original_stage(
                name, df.withColumn(column, corruptions[column]), *args
            )

        monkeypatch.setattr(store, "stage", stage_corrupted)
        return collect_failure_counts(
            clean.build_and_test_clean(store, readings_df, undecoded_df)
        )

    def build_expected_failures(source_table: str) -> dict:
        checks = ((source_table, "missing_from"), (clean.CLEAN, "unexpected_in"))
        return {
            (table, f"{check}_{scope}"): 1
            for table, check in checks
            for scope in ("outputs", "years")
        }

    assert run_with_corrupted_column("n_5") == build_expected_failures(clean.CLEAN)
    assert run_with_corrupted_column("destination") == build_expected_failures(
        clean.QUARANTINE
    ) | {(clean.CLEAN, "no_measure"): 1}


@pytest.mark.parametrize("stored_as", ["decimal(10,2)", "decimal(24,2)"])
def test_equal_measures_reconcile_across_decimal_encodings(
    spark, store, folder, stored_as
):
    readings_df, undecoded_df = (
        read(spark, folder, "smart_readings") for read in (read_table, read_undecoded)
    )
    readings_df.withColumn("n_5", col("n_5").cast(stored_as)).write.parquet(
        f"{folder}/narrower"
    )
    widened_dfs = (
        spark.read.schema(df.schema).parquet(f"{folder}/narrower")
        for df in (readings_df, undecoded_df)
    )
    assert collect_failure_counts(clean.build_and_test_clean(store, *widened_dfs)) == {}


def test_routing_codegen_stays_below_jit_method_size_limit(
    spark, store, folder, monkeypatch, capsys
):
    original_stage = store.stage
    monkeypatch.setattr(
        store,
        "stage",
        lambda name, df, *args: df.explain("codegen")
        or original_stage(name, df, *args),
    )
    clean.stage_clean_and_quarantine(store, read_table(spark, folder, "smart_readings"))
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
