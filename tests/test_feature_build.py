"""Tests for the feature tables' quality gate, validation rules, audit and refresh."""

import logging
import re
from dataclasses import replace

import pyarrow as pa
import pytest
from fleetmart.plans.features.spec import ALL_FEATURES, FEATURE_TABLES, FeatureSpec
from tests.builders import day, failure, make_reading

SPEC = FeatureSpec(attributes=(5, 9), windows=(7,))
READINGS = [
    make_reading(disk, day(n), r_5=n * disk, n_5=100, r_9=n, n_9=99)
    for disk in (1, 2)
    for n in range(60)
    if n % 11
]
FAILURES = [failure(1, day(45)), failure(1, day(50))]


def test_default_tables_have_expected_column_count_and_order():
    assert [
        len(ALL_FEATURES.columns(representation)) for representation in FEATURE_TABLES
    ] == [847, 429, 429]
    columns = ALL_FEATURES.columns()
    assert columns[5:9] == ["observation_date", "r_1", "r_1_mean_7d", "r_1_mean_14d"]
    assert (
        columns[423:425] == ["r_211_mean_shift_valid_30d", "n_1"]
        and columns[-1] == "target_30d"
    )
