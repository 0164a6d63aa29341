"""Tests for numerical edge cases in statistics, approximation error bounds, rankings and exports."""

import csv
import math
import random
from collections import Counter
from decimal import Context, Decimal
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, desc

from fleetmart.operators import statistics
from fleetmart.operators.distributions import approx_distinct_by_period
from fleetmart.operators.duplicates import find_duplicate_rows
from fleetmart.operators.pair_moments import pairwise_stats
from fleetmart.operators.ranking import (
    rank_all,
    running_totals,
    top_per_group,
    with_totals,
)
from fleetmart.plans.profiling import export, queries
from fleetmart.plans.telemetry.queries import approx_active_drives
from fleetmart.sources.csv_files import CSV_REPORT_FORMAT
from fleetmart.sources.store import TableStore
from tests.builders import day, failure, make_dataframe, make_reading, write_tables
from tests.comparison import assert_same_table, collect_row_counts

MAX_UNSCALED_DECIMAL = 10**38 - 1


def make_decimal_df(spark, groups: dict[str, list[int]]):
    names, values = zip(
        *(
            (name, Decimal(v).scaleb(-6, Context(prec=38)))
            for name, unscaled_values in groups.items()
            for v in unscaled_values
        )
    )
    return spark.createDataFrame(
        pa.table({"name": names, "x": pa.array(values, pa.decimal128(38, 6))})
    ).repartition(3)


def test_histogram_edges_are_exact_over_full_decimal_range(spark):
    ranges = {
        "small": (0, 300_000),
        "narrow": (2**47 * 10**6, 2**47 * 10**6 + 80),
        "vast": (0, 4 * 10**37),
        "full": (-MAX_UNSCALED_DECIMAL, MAX_UNSCALED_DECIMAL),
    }
    groups = {
        name: [
            v
            for edge in range(41)
            for offset in (-1, 0, 1)
            if low <= (v := low + (high - low) * edge // 40 + offset) <= high
        ]
        for name, (low, high) in ranges.items()
    }
    expected = Counter(
        (name, min(40, 1 + 40 * (v - low) // (high - low)))
        for name, (low, high) in ranges.items()
        for v in groups[name]
    )
    buckets_df = statistics.histogram(
        make_decimal_df(spark, groups | {"constant": [7, 7]}), ["name"], ["x"]
    )
    assert {(row.name, row.bucket): row.row_count for row in buckets_df.collect()} == {
        **expected,
        ("constant", 1): 2,
    }


def test_univariate_stats_handle_constant_single_and_extreme_values(spark):
    groups = {
        "constant": [100_000] * 1000,
        "single": [5],
        "enormous": [MAX_UNSCALED_DECIMAL, MAX_UNSCALED_DECIMAL, 0, 0],
    }
    stats = {
        row.name: row
        for row in statistics.univariate_stats(
            make_decimal_df(spark, groups), ["name"], ["x"]
        ).collect()
    }
    assert (stats["constant"].sample_variance, stats["single"].standard_deviation) == (
        0,
        None,
    )
    assert (stats["enormous"].mean, stats["enormous"].sample_variance) == pytest.approx(
        (5e31, 1e64 / 3)
    )


def test_regression_handles_degenerate_pairs(spark):
    cases = {
        "rising": (
            [(1, 3), (2, 5), (3, 7), (9, None)],
            (3, 2, 1, 2, 1, "INCREASE_TOGETHER"),
        ),
        "offset": (
            [(2**47 + n, -n) for n in range(3)],
            (3, -1, -1, -1, 2**47, "MOVE_OPPOSITELY"),
        ),
        "unrelated": (
            [(0.1, 1), (0.2, 0), (0.3, 1)],
            (3, 0, 0, 0, 2 / 3, "NO_LINEAR_RELATIONSHIP"),
        ),
        "flat a": (
            [(0.1, n) for n in range(50)] + [(7, None)],
            (50, 0, None, None, None, "NO_LINEAR_RELATIONSHIP"),
        ),
        "flat b": (
            [(n, 0.1) for n in range(50)],
            (50, 0, None, 0, 0.1, "NO_LINEAR_RELATIONSHIP"),
        ),
        "one": ([(1, 1)], (1, None, None, None, None, "NO_LINEAR_RELATIONSHIP")),
        "none": ([(None, 1)], (0, None, None, None, None, "NO_LINEAR_RELATIONSHIP")),
    }
    rows = [
        {"name": name, "a": a, "b": b}
        for name, (pairs, _) in cases.items()
        for a, b in pairs
    ]
    regressions_df = pairwise_stats(
        spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(3),
        ["name"],
        [("a", "b")],
    )
    assert {row.name: row[2:] for row in regressions_df.collect()} == {
        name: pytest.approx(expected, abs=1e-12)
        for name, (_, expected) in cases.items()
    }


def test_stats_of_large_low_variance_counters_match_exact_arithmetic(spark):
    rng = random.Random(4)
    groups = {
        "step": [(2**48 + n % 2, 100 - n % 2) for n in range(1000)],
        "noisy": [
            (-(10**30) + rng.randrange(9), 2**60 + rng.randrange(5) + n // 300)
            for n in range(1000)
        ],
    }
    rows = [
        make_reading(1, day(0), name, r_5=a, n_5=b)
        for name, pairs in groups.items()
        for a, b in pairs
    ]
    # An unpaired outlier must not reduce the precision of the pairwise statistics.
    readings_df = make_dataframe(
        spark, "smart_readings", [*rows, make_reading(1, day(0), "noisy", n_5=0)]
    ).repartition(3)
    stats = {
        row.model_code: row
        for row in statistics.univariate_stats(
            readings_df, ["model_code"], ["r_5"]
        ).collect()
    }
    regressions = {
        row.model_code: row
        for row in pairwise_stats(
            readings_df, ["model_code"], [("r_5", "n_5")]
        ).collect()
    }
    for name, pairs in groups.items():
        means = [Fraction(sum(values), len(values)) for values in zip(*pairs)]
        centred = [(a - means[0], b - means[1]) for a, b in pairs]
        var_a, cov_ab, var_b = (
            sum(pair[i] * pair[j] for pair in centred) / 999
            for i, j in [(0, 0), (0, 1), (1, 1)]
        )
        assert (stats[name].mean, stats[name].sample_variance) == pytest.approx(
            (means[0], var_a), rel=1e-9
        )
        expected = (
            cov_ab,
            cov_ab / math.sqrt(var_a * var_b),
            cov_ab / var_a,
            means[1] - cov_ab / var_a * means[0],
        )
        assert regressions[name][3:7] == pytest.approx(
            [*map(float, expected)], rel=1e-12
        )


def test_pair_statistics_include_reference_sql_regressions(spark, data_dir, stated):
    pairs = queries.measure_pair_statistics(spark, data_dir).toArrow()
    expected = stated("raw_normalized_regression", data_dir)
    assert len(pairs) == len(expected) // 51 * 102 * 101
    raw_normalized_pairs = [
        row | {"attribute_id": int(row["variable_a"][2:])}
        for row in pairs.to_pylist()
        if row["variable_a"].replace("R", "N") == row["variable_b"]
    ]
    assert_same_table(
        pa.Table.from_pylist(raw_normalized_pairs, expected.schema), expected
    )


def test_pair_sample_is_small_and_excludes_null_measures(spark, tmp_path):
    rows = [
        make_reading(n, day(0), r_9=n, r_5=n % 2 or None) | {"source_row": n}
        for n in range(30_000)
    ]
    sample = queries.measure_pair_sample(
        spark, write_tables(tmp_path, smart_readings=rows)
    ).collect()
    assert 1 <= len(sample) <= 20 and all(
        (row.r_9, row.r_5) == (row.source_row, 1) for row in sample
    )


def test_quartiles_are_within_one_percent_rank_error(spark, test_data, stated):
    dataset_dir = str(test_data / "sf0.01")
    bounds = {
        (row["data_year"], row["variable"]): row
        for row in stated("quartile_bounds", dataset_dir).to_pylist()
    }
    quartile_rows = queries.measure_quartiles(spark, dataset_dir).collect()
    assert sorted(actual[:2] for actual in quartile_rows) == sorted(bounds)
    for actual in quartile_rows:
        expected = bounds[actual[:2]]
        assert all(
            actual[name] == expected[name]
            for name in ("non_null_rows", "minimum", "maximum")
        )
        assert all(
            low <= q <= high
            for low, q, high in zip(
                expected["lower_bounds"],
                (actual.q1, actual.median, actual.q3),
                expected["upper_bounds"],
            )
        )


def test_active_drive_estimates_are_within_tolerance(spark, data_dir, stated):
    exact_counts = {
        tuple(row.values())[:3]: row["disks"]
        for row in stated("exact_active_drives", data_dir).to_pylist()
    }
    assert {
        row[:3]: row.approx_disks
        for row in approx_active_drives(spark, data_dir).collect()
    } == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_estimates_ignore_order_and_duplicates(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "'fleet' AS name", "int(id >= 100000) AS month", "id % 250000 AS disk"
    )
    estimates, estimates_with_duplicates = (
        dict(
            approx_distinct_by_period(source_df, ["name"], "month", "disk")
            .select("month", "estimate")
            .collect()
        )
        for source_df in (df, df.union(df).repartition(5))
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx({0: 100_000, 1: 200_000, None: 250_000}, rel=0.05)
    )


def test_sample_has_expected_size_regardless_of_partitioning(spark):
    df = spark.range(400_000).selectExpr(
        "id", "id % 2 AS half", "id AS a", "if(id < 200000, id, NULL) AS b"
    )
    sample = collect_row_counts(
        statistics.sample_pairs(df, ["half"], ["id"], ("a", "b"), percent=0.5)
    )
    assert abs(len(sample) - 1000) <= 5 * math.sqrt(1000) and all(
        b is not None for *_, b in sample
    )
    assert sample == collect_row_counts(
        statistics.sample_pairs(
            df.repartition(7), ["half"], ["id"], ("a", "b"), percent=0.5
        )
    )
    assert sample != collect_row_counts(
        statistics.sample_pairs(df, ["half"], ["id"], ("a", "b"), percent=0.5, seed=1)
    )
    assert collect_row_counts(
        statistics.sample_pairs(df, ["half"], ["id"], ("a", "b"), percent=20), "half"
    ) == {(0,): 10_000, (1,): 10_000}


def test_rankings_match_python_sort(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    values = random.Random(1).sample(range(10**6), 4000)
    groups = {None: values[:3000], "b": values[3000:]}
    df = session.createDataFrame(
        pa.Table.from_pylist(
            [
                {"g": g, "v": v}
                for g, group_values in groups.items()
                for v in group_values
            ]
        )
    )
    expected_ranks = [
        (g, v, rank, len(group_values))
        for g, group_values in groups.items()
        for rank, v in enumerate(sorted(group_values)[::-1], start=1)
    ]
    assert collect_row_counts(
        rank_all(df, ["g"], [desc("v")], "rank", "size")
    ) == Counter(expected_ranks)
    assert collect_row_counts(
        top_per_group(df, ["g"], [desc("v")], 1500, "rank")
    ) == Counter(row[:3] for row in expected_ranks if row[2] <= 1500)
    assert collect_row_counts(
        running_totals(df, ["g"], [col("v")], ["v"]), "g", "v_so_far", "v_in_all"
    ) == Counter(
        (g, total, sum(group_values))
        for g, group_values in groups.items()
        for total in accumulate(sorted(group_values))
    )
    assert collect_row_counts(with_totals(df, ["g"], size=count("*")), "g", "size") == {
        (None, 3000): 3000,
        ("b", 1000): 1000,
    }
    assert collect_row_counts(with_totals(df, [], size=count("*")), "size") == {
        (4000,): 4000
    }


@pytest.mark.parametrize("broadcast_hashes", [0, 100])
def test_finds_duplicate_rows_with_and_without_broadcast(spark, broadcast_hashes):
    values = "(1, 1, NULL), (1, 1, NULL), (1, NULL, 1), (1, 0, 0), (1, 0, 0), (1, 0, 0), (1, 1, 0), (2, 0, 0)"
    duplicates_df = find_duplicate_rows(
        spark.sql(f"SELECT * FROM VALUES {values} AS t(k, a, b)"),
        ["k"],
        ["a", "b"],
        broadcast_hashes,
    )
    assert (
        collect_row_counts(duplicates_df, "k", "row_count") == {(1, 2): 1, (1, 3): 1}
        and len(collect_row_counts(duplicates_df, "fingerprint")) == 2
    )


def test_exported_reports_match_reference_sql(
    spark, data_dir, stated, tmp_path, monkeypatch
):
    export_store = TableStore(spark, str(tmp_path), CSV_REPORT_FORMAT)
    monkeypatch.setattr(TableStore, "scratch", lambda *_: export_store)
    summary = queries.telemetry_profile_export(spark, data_dir).collect()
    assert len(summary) == 10
    for name, row_count, header in summary:
        expected = stated(
            "identical_reading_sets" if name == "exact_duplicates" else name, data_dir
        )
        assert_same_table(
            export_store.read(name).drop("fingerprint").toArrow(), expected
        )
        files = [
            list(csv.reader(path.read_text().splitlines(True)))
            for path in Path(tmp_path, name).glob("*/*.csv")
        ]
        assert {",".join(lines[0]) for lines in files} == {header}
        assert sum(len(lines) - 1 for lines in files) == row_count == expected.num_rows


def test_rerun_overwrites_failure_exports(spark, tmp_path):
    export_store = TableStore(spark, str(tmp_path), CSV_REPORT_FORMAT)
    assert not export.export_failure_profile(
        export_store,
        make_dataframe(
            spark, "drive_failures", [failure(None, day(0)), failure(1, day(0))]
        ),
    )
    assert collect_row_counts(export_store.read(export.LABEL_NULL_COUNTS)) == {
        ("DISK_ID", 1, 50.0): 1
    }
    assert export.export_failure_profile(
        export_store, make_dataframe(spark, "drive_failures", [failure(1, day(0), "")])
    )
    assert collect_row_counts(export_store.read(export.LABEL_NULL_COUNTS)) == {}
    assert collect_row_counts(export_store.read(export.LABEL_COMBINATIONS)) == {
        ("[]", 0, 1): 1
    }
