"""Tests for table commits, upserts and the shared workspace directory."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import unquote

import pytest

from fleetmart.errors import ValidationError
from fleetmart.session import run_concurrently
from fleetmart.sources import workspace
from fleetmart.sources.csv_files import CSV_REPORT_FORMAT
from fleetmart.sources.relations import (
    read_relation,
    read_table,
    repartition_small_scan,
)
from fleetmart.sources.store import DatePartitioning, TableStore
from tests.builders import day
from tests.comparison import get_physical_plan, collect_row_counts


def make_key_value_df(spark, values: str):
    return spark.sql(
        f"SELECT CAST(k AS INT) AS k, CAST(v AS STRING) AS v FROM VALUES {values} AS t(k, v)"
    ).coalesce(1)


def test_staged_rows_are_visible_only_after_commit(spark, store):
    original_df = store.write("a", make_key_value_df(spark, "(1, 'old')"))
    staged = store.stage_all(
        {
            "a": make_key_value_df(spark, "(1, 'new')"),
            "b": make_key_value_df(spark, "(2, 'new')"),
        }
    )
    reader = TableStore(spark, store.root)
    assert collect_row_counts(reader.read("a")) == {(1, "old"): 1} and "b" not in reader
    store.commit(staged)
    assert collect_row_counts(reader.read("a")) == {
        (1, "new"): 1
    } and collect_row_counts(reader.read("b")) == {(2, "new"): 1}
    assert collect_row_counts(original_df) == {(1, "old"): 1}
    assert [Path(folder).name for folder in store.unused_folders()] == [
        Path(unquote(original_df.inputFiles()[0])).parent.name
    ]


def dated(spark, *rows: tuple):
    """Build a DataFrame from (key, value, day offset from 2019-01-01) tuples."""
    return spark.createDataFrame(
        [(k, v, None if n is None else day(n)) for k, v, n in rows],
        "k int, v string, d date",
    )


def test_upsert_of_new_keys_only_appends(spark, store):
    store.write("t", make_key_value_df(spark, "(1, 'a'), (NULL, 'b'), (9, 'c')"))
    store.commit(
        {"t": store.stage_upsert("t", make_key_value_df(spark, "(5, 'new')"), ["k"])}
    )
    assert store.unused_folders() == []
    store.commit(
        {
            "t": store.stage_upsert(
                "t",
                make_key_value_df(spark, "(NULL, 'B'), (9, NULL), (7, 'new')"),
                ["k"],
            )
        }
    )
    assert len(store.unused_folders()) == 2
    assert collect_row_counts(store.read("t")) == Counter(
        [(1, "a"), (None, "B"), (9, None), (5, "new"), (7, "new")]
    )


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, store):
    rows = [(1, "a", 0), (2, "a", 40), (3, "a", 41), (4, "a", 70), (5, "a", None)]
    files_before = set(
        store.write(
            "t", dated(spark, *rows), periods=DatePartitioning("d")
        ).inputFiles()
    )
    changes = [(2, "moved", 100), (5, "b", None), (6, "new", 1)]
    store.commit({"t": store.stage_upsert("t", dated(spark, *changes), ["k"])})
    result_df = store.read("t")
    assert collect_row_counts(result_df) == collect_row_counts(
        dated(spark, rows[0], *rows[2:4], *changes)
    )
    rewritten_partitions = {
        Path(uri).parent.name for uri in files_before - set(result_df.inputFiles())
    }
    assert rewritten_partitions == {
        "period=2019-02-01",
        "period=__HIVE_DEFAULT_PARTITION__",
    }
    assert {
        Path(folder).name for folder in store.unused_folders()
    } == rewritten_partitions
    assert "part-" not in get_physical_plan(
        result_df
    ) and "Filter (" not in get_physical_plan(result_df)


def test_date_range_read_prunes_partitions(spark, store):
    store.write(
        "t",
        dated(spark, *((n, "a", n) for n in range(0, 120, 10))),
        periods=DatePartitioning("d"),
    )
    filtered_df = store.read("t", day(45), day(60))
    assert collect_row_counts(filtered_df, "k") == {(50,): 1, (60,): 1}
    assert re.search(
        r"PartitionFilters: \[.*period#\d+ >= 2019-02-01",
        get_physical_plan(filtered_df),
    )
    with pytest.raises(ValidationError, match="laid out by date"):
        store.read(store.stage("plain", make_key_value_df(spark, "(1, 'a')")), day(0))


def test_upsert_can_delete_rows_and_move_rows_between_partitions(spark, store):
    store.write("t", make_key_value_df(spark, "(1, 'a'), (2, 'a'), (3, 'b')"), ["v"])
    store.commit(
        {
            "t": store.stage_upsert(
                "t",
                make_key_value_df(spark, "(1, 'b')"),
                ["k"],
                replacing=make_key_value_df(spark, "(1, ''), (3, '')"),
            )
        }
    )
    assert collect_row_counts(store.read("t")) == {(1, "b"): 1, (2, "a"): 1}
    partitions = store.split(store.tables()["t"])
    assert {
        value: collect_row_counts(store.read(partition), "k")
        for value, partition in partitions.items()
    } == {"a": {(2,): 1}, "b": {(1,): 1}}


@pytest.mark.parametrize(
    "columns", [["k"], ["k", "v", "1 AS extra"], ["bigint(k) AS k", "v"]]
)
def test_upsert_and_append_reject_schema_mismatch(spark, store, columns):
    mismatched_df = store.write("t", make_key_value_df(spark, "(1, 'a')")).selectExpr(
        *columns
    )
    with pytest.raises(ValidationError, match="differ"):
        store.stage_upsert("t", mismatched_df, ["k"])
    with pytest.raises(ValidationError, match="differ"):
        store.append("t", mismatched_df)


def test_tables_can_be_read_by_name_or_query(spark, store):
    store.write("named_pairs", make_key_value_df(spark, "(1, 'a'), (2, 'b')"))
    store.register_views()
    assert read_relation(spark, table="named_pairs").count() == 2
    assert collect_row_counts(
        read_relation(spark, query="SELECT v FROM named_pairs WHERE k = 2")
    ) == {("b",): 1}
    with pytest.raises(ValidationError):
        read_relation(spark)
    with pytest.raises(ValidationError, match="no table"):
        store.read("absent")


def test_csv_reports_round_trip(spark, tmp_path):
    export_store = TableStore(spark, str(tmp_path), CSV_REPORT_FORMAT)
    report = make_key_value_df(
        spark,
        r"""(1, '["R_1","N_1"]'), (2, ''), (3, NULL), (NULL, ' a,\\\n"b" '), (5, '#é')""",
    ).selectExpr(
        "*",
        "k / 3 AS share",
        "TIMESTAMP_NTZ '2019-03-10 02:30:00.123456' AS seen",
        "DATE '2019-01-01' AS day",
        "k > 1 AS flag",
    )
    assert collect_row_counts(
        export_store.write("report", report)
    ) == collect_row_counts(report)
    assert export_store.write("empty", report.limit(0)).count() == 0
    assert [path.read_text() for path in tmp_path.glob("empty/*/*.csv")] == [
        "k,v,share,seen,day,flag\n"
    ]


def test_materialized_tables_remain_in_checkpoint_dir_until_released(spark, store):
    source_df = store.write("given", spark.range(3))
    with workspace.materialized(source_df) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    workspace.release_materialized(source_df)
    assert not file.parent.exists() and source_df.count() == 3


def test_job_releases_intermediate_tables_unless_retained(spark):
    with workspace.releasing_intermediates() as retain:
        materialized_dfs = run_concurrently(
            spark, *[lambda: workspace.materialize(spark.range(3))] * 2
        )
        files = [
            Path(df.inputFiles()[0].removeprefix("file://")) for df in materialized_dfs
        ]
        retain(materialized_dfs[1])
    assert [file.exists() for file in files] == [False, True]


def test_read_table_does_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_table(session, data_dir, "taxi_zones")
    assert session.conf.getAll == conf_before


def test_repartitions_only_scans_with_few_partitions(spark):
    many_partitions_df = spark.range(100, numPartitions=50)
    assert repartition_small_scan(many_partitions_df, ["id"]) is many_partitions_df
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), ["id"]
        ).rdd.getNumPartitions()
        > 1
    )
