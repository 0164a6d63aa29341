"""End-to-end tests for the pipeline, from input files to published tables, and for the CLI."""

import re
from collections import Counter
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from fleetmart.catalog import QUERIES
from fleetmart.plans.telemetry.warehouse import describe_warehouse
from fleetmart.schemas.telemetry import MEASURES
from tests.builders import (
    table,
    write_tables,
)
from tests.comparison import collect_row_counts


def build_typed_tables_with_sql(stated, raw_dir, output_dir) -> str:
    """Convert the raw tables to typed tables using the reference SQL and return the output directory."""
    readings = [
        row
        | {
            name: Decimal(text)
            for name, text in zip(MEASURES, row["measure_values"].split(","))
            if text
        }
        for row in stated("typed_readings", raw_dir).to_pylist()
    ]
    return write_tables(
        output_dir,
        smart_readings=readings,
        drive_failures=stated("typed_failures", raw_dir).to_pylist(),
    )


@pytest.fixture(scope="module")
def reload(data_dir, stated, tmp_path_factory) -> list[str]:
    """Return the directories of typed tables from before and after the staged reload."""
    base_dir = tmp_path_factory.mktemp("reload")
    labels = pq.read_table(f"{data_dir}/failure_raw.parquet").to_pylist()
    records = stated("raw_reload_merge", data_dir).to_pylist()
    merged_dir = write_tables(base_dir / "raw", smart_raw=records, failure_raw=labels)
    return [
        build_typed_tables_with_sql(stated, raw_dir, base_dir / name)
        for name, raw_dir in (("before", data_dir), ("after", merged_dir))
    ]


def test_layer_quality_checks_fail_only_on_invalid_data(spark, data_dir, stated):
    assert collect_row_counts(
        QUERIES["clean_layer_test_report"](spark, data_dir), "status", "failures"
    ) == {("PASS", 0): 10}
    fact_queries = {
        "fct_smart_daily_all": "telemetry_star_build",
        "fct_smart_daily_mc1": "cohort_daily_fact",
    }
    duplicate_key_counts = {
        table: sum(
            occurrences > 1
            for occurrences in Counter(
                stated(name, data_dir)["smart_daily_key"].to_pylist()
            ).values()
        )
        for table, name in fact_queries.items()
    }
    expected = {
        (table, "unique", "smart_daily_key"): count
        for table, count in duplicate_key_counts.items()
    }
    drives = stated("drive_dimension", data_dir)
    expected |= {
        ("dim_ssd", "not_null", name): drives[name].null_count
        for name in ("disk_id", "model_code")
    }
    report = QUERIES["star_key_test_report"](spark, data_dir).collect()
    assert {row[:3]: row.failures for row in report if row.status == "FAIL"} == expected


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("stream_counter_jumps", 0),
        ("measure_correlations", 231),
        ("attribute_retention_policy", 51),
    ],
)
def test_queries_handle_empty_tables(spark, tmp_path, name, rows):
    assert len(QUERIES[name](spark, write_tables(tmp_path)).collect()) == rows
