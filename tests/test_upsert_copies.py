"""Tests for how an upsert rewrites unchanged rows in the target table."""

import re

import pytest

from fleetmart.sources import store as stores
from tests.comparison import collect_row_counts
from tests.test_scaling import capture_physical_plans


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_shuffles_unchanged_rows_only_when_replaced_rows_exceed_broadcast_limit(
    spark, store, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(stores, "_BROADCAST_MASKS", 1)
    target_df = spark.range(900, numPartitions=2).selectExpr(
        "nullif(id % 300, 7) AS key",
        "add_months(DATE '2018-01-05', int(nullif(id % 3, 0))) AS day",
        "id AS value",
    )
    store.write("rows", target_df, periods=stores.DatePartitioning("day"))
    update_condition = "key IS NULL OR key % 5 = 4"
    updates_df = (
        target_df.filter(update_condition)
        .selectExpr("key", "DATE '2019-01-01' AS day", "-1L AS value")
        .distinct()
    )
    plans = capture_physical_plans(
        spark,
        lambda: store.commit({"rows": store.stage_upsert("rows", updates_df, ["key"])}),
    )
    assert collect_row_counts(store.read("rows")) == collect_row_counts(
        target_df.filter(f"NOT ({update_condition})").union(updates_df)
    )
    plan_above_union = re.search(r"WriteFiles(.*?)Union", plans, re.DOTALL)[1]
    assert ("Exchange" not in plan_above_union) == broadcast and (
        "LeftAnti" not in plans
    ) == broadcast
