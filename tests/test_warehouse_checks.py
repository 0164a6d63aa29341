"""Tests that data quality checks on the warehouse layers read measures as undecoded bytes."""

import re

from fleetmart.plans.telemetry import star, typed, warehouse
from tests.builders import make_dataframe, make_raw_failure, make_raw_reading
from tests.comparison import collect_row_counts
from tests.test_scaling import capture_physical_plans


def test_layer_checks_do_not_decode_measures(spark, store, monkeypatch):
    raw_readings = [
        make_raw_reading(1, r_5="0"),
        make_raw_reading(2, disk_id="2", r_5="1", n_5="-1"),
        make_raw_reading(3, disk_id="3"),
    ]
    labels_df = make_dataframe(
        spark, "failure_raw", [make_raw_failure(2, "2019-01-20")]
    )
    original_test_layers = warehouse._test_layers
    reports = []
    plans = []

    def capture_layer_checks(*args) -> None:
        plans.append(
            capture_physical_plans(
                spark, lambda: reports.append(original_test_layers(*args))
            )
        )

    monkeypatch.setattr(warehouse, "_test_layers", capture_layer_checks)
    warehouse.build_warehouse(
        store,
        {"raw": make_dataframe(spark, "smart_raw", raw_readings)},
        {"labels": labels_df},
    )
    assert set(re.findall(r"[rn]_\d+:(\w+)", plans[0])) == {"binary"}
    failed_checks = collect_row_counts(
        reports[0].filter("status != 'PASS'"), "table_name", "test", "failures"
    )
    assert failed_checks == {
        (name, "unpaired_measure", 1): 1
        for name in (typed.READINGS_TABLE.name, star.DAILY_FACT, star.COHORT_DAILY_FACT)
    }
