"""Tests for optimizations that reduce the per-value cost of writing and validating wide tables."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from fleetmart.plans.telemetry import star
from fleetmart.plans.telemetry.queries import build_star
from fleetmart.sources.store import DatePartitioning
from tests.builders import day, make_reading, write_tables
from tests.comparison import collect_row_counts
from tests.test_scaling import capture_physical_plans


@pytest.mark.parametrize("features", [0, 400])
def test_column_stats_cover_only_keys_and_dates_without_affecting_filters(
    spark, store, features
):
    source_df = spark.range(9, numPartitions=1).selectExpr(
        "string(id) AS drive",
        "DATE '2018-01-05' AS day",
        "CAST(nullif(id % 3, 0) AS DECIMAL(38, 6)) AS r_5",
        *(f"id / 2 AS f{i}" for i in range(features)),
    )
    stored_df = store.write("rows", source_df, periods=DatePartitioning("day"))
    row_group = pq.read_metadata(
        unquote(urlparse(stored_df.inputFiles()[0]).path)
    ).row_group(0)
    column_chunks = map(row_group.column, range(row_group.num_columns))
    assert [chunk.path_in_schema for chunk in column_chunks if chunk.is_stats_set] == [
        "drive",
        "day",
    ]
    for condition in ("r_5 > 1", "r_5 IS NULL", f"{source_df.columns[-1]} = 1"):
        assert (
            collect_row_counts(stored_df.filter(condition), "drive")
            == collect_row_counts(source_df.filter(condition), "drive")
            != {}
        )


def test_star_checks_detect_unpaired_measures_without_decoding(spark, store, tmp_path):
    input_dir = write_tables(
        tmp_path,
        smart_readings=[
            make_reading(1, day(0), r_5=0),
            make_reading(2, day(0), r_5=1, n_5=0),
        ],
    )
    tables = {}
    assert "r_5:binary" in capture_physical_plans(
        spark, lambda: tables.update(build_star(store, input_dir))
    )
    failed_checks = collect_row_counts(
        store.read("star_tests").filter("status != 'PASS'"),
        "table_name",
        "test",
        "failures",
    )
    assert failed_checks == {
        (fact, "unpaired_measure", 1): 1
        for fact in (star.DAILY_FACT, star.COHORT_DAILY_FACT)
    }
    assert collect_row_counts(tables[star.COHORT_DAILY_FACT], "r_5") == {
        (0,): 1,
        (1,): 1,
    }
