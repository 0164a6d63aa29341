"""Tests for the optimizations that limit per-task memory and shuffle size as tables grow."""

import re
import time
from collections.abc import Callable
from functools import partial

from fleetmart.operators.columnwise import partial_value_counts
from fleetmart.operators.statistics import histogram
from fleetmart.session import run_concurrently, unless_chosen
from fleetmart.sources.store import DatePartitioning
from fleetmart.streaming import series
from fleetmart.streaming.feed import ParquetStreamSource
from tests.comparison import get_physical_plan, collect_row_counts


def capture_physical_plans(spark, action: Callable[[], object]) -> str:
    """Run `action` and return the physical plans of the queries it executes, including writes."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_execution_id = list_executions().last().executionId()
    action()
    newest_first = list_executions().reverseIterator()
    plans = []
    while (execution := newest_first.next()).executionId() > baseline_execution_id:
        plans.append(execution.physicalPlanDescription())
    return "\n".join(plans)


def test_replay_writes_files_without_shuffle(spark):
    plans = capture_physical_plans(
        spark, lambda: ParquetStreamSource.replay(spark.range(1000, numPartitions=2))
    )
    assert "WriteFiles" in plans and "RoundRobinPartitioning" not in plans


def test_date_partitioned_write_avoids_full_sort(spark, store):
    # 100 monthly partitions exceed the per-task limit on concurrent file writers.
    df = spark.range(300, numPartitions=1).selectExpr(
        "id", "add_months(DATE '2018-01-05', int(id % 100)) AS day"
    )
    plans = capture_physical_plans(
        spark, lambda: store.write("rows", df, periods=DatePartitioning("day"))
    )
    assert "WriteFiles" in plans and ") Sort" not in plans
    assert (
        collect_row_counts(store.read("rows")) == collect_row_counts(df)
        and len(store.read("rows").inputFiles()) == 100
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_temporary_config_is_scoped_to_block_and_respects_explicit_value(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"

    def get_effective_value(value: str) -> str:
        with unless_chosen(session, conf_key, value):
            time.sleep(0.05)
            return session.conf.get(conf_key)

    assert run_concurrently(
        session, *(partial(get_effective_value, value) for value in "80808")
    ) == list("80808")
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "3")
    assert get_effective_value("8") == session.conf.get(conf_key) == "3"


def test_daily_transition_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(series, "_VALUES_PER_TASK", 50)
    values_df = spark.range(400).selectExpr(
        "id % 40 AS disk_id",
        "'MC1' AS model_code",
        "'R_5' AS variable",
        "date_add(DATE '2018-01-01', int(id / 40)) AS observation_date",
        "id AS value",
    )
    transitions_df = series._compute_daily_transitions(
        values_df.filter("value != 281"), values_df.filter("value = 281")
    )
    assert (
        get_physical_plan(transitions_df).count("Exchange") == 1
        and transitions_df.rdd.getNumPartitions() == 8
    )
    expected = [(281, 241, True), (321, 281, True), (361, 321, False)]
    assert (
        sorted(
            collect_row_counts(
                transitions_df.selectExpr("value", "before.value AS earlier", "is_new")
            ).elements()
        )
        == expected
    )


def test_histogram_scans_once_and_preaggregates_equal_values(spark):
    df = spark.range(900, numPartitions=1).selectExpr(
        "int(NULL) AS year",
        "CAST(nullif(id % 3, 0) AS DECIMAL(38, 6)) AS x",
        "CAST(NULL AS DECIMAL(38, 6)) AS y",
    )
    assert collect_row_counts(partial_value_counts(df, ["year"], ["x", "y"])) == {
        (None, "X", 1, 300): 1,
        (None, "X", 2, 300): 1,
    }
    buckets = []
    plans = capture_physical_plans(
        spark, lambda: buckets.extend(histogram(df, ["year"], ["x", "y"]).collect())
    )
    assert plans.count(") Range") == 1
    assert {row.bucket: row.row_count for row in buckets} == {1: 300, 40: 300}
