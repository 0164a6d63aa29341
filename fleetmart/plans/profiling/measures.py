"""Correlation, regression and dependence statistics for pairs of measures."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, split, upper

from fleetmart.errors import ValidationError
from fleetmart.operators.columnwise import count_pairs
from fleetmart.operators.merge import null_safe_join
from fleetmart.operators.pair_moments import pairwise_stats
from fleetmart.operators.statistics import rank_dependence
from fleetmart.plans.profiling.missingness import YEAR_COLUMN, with_data_year
from fleetmart.plans.telemetry.clean import is_cohort
from fleetmart.schemas.telemetry import (
    ATTRIBUTES,
    COHORT_ATTRIBUTES,
    MEASURES,
    get_measure_pairs,
)
from fleetmart.sources.workspace import materialize

_ZERO_VARIANCE_TOLERANCE = 1e-9


def regress_normalised_on_raw(readings: DataFrame) -> DataFrame:
    """Regress the normalised value on the raw value per year and attribute."""
    stats = pairwise_stats(
        with_data_year(readings),
        [YEAR_COLUMN],
        list(get_measure_pairs(ATTRIBUTES).values()),
    )
    return stats.withColumn("pair", _attribute_for_pair(ATTRIBUTES)).withColumnRenamed(
        "pair", "attribute_id"
    )


def compute_cohort_correlations(readings: DataFrame) -> DataFrame:
    """Compute pairwise covariance and correlation of the cohort's raw measures across all years."""
    attribute_pairs = list(combinations(sorted(COHORT_ATTRIBUTES), 2))
    column_pairs = [(f"r_{a}", f"r_{b}") for a, b in attribute_pairs]
    # Add an all-null row so every pair has a result even if the cohort has no readings.
    cohort = readings.filter(is_cohort()).unionByName(
        readings.sparkSession.range(1).select(), allowMissingColumns=True
    )
    attributes_a, attributes_b = zip(*attribute_pairs)
    return pairwise_stats(cohort, [], column_pairs).select(
        _attribute_for_pair(attributes_a).alias("attribute_a"),
        _attribute_for_pair(attributes_b).alias("attribute_b"),
        "paired_rows",
        "covariance",
        "correlation",
    )


def compute_measure_pair_stats(
    readings: DataFrame, pair: tuple[str, str] | None = None
) -> DataFrame:
    """Regress the second measure of ``pair`` on the first, per year. Defaults to all ordered pairs."""
    pairs = (
        [tuple(name.lower() for name in pair)]
        if pair
        else list(permutations(MEASURES, 2))
    )
    if len({*pairs[0]} & {*MEASURES}) != 2:
        raise ValidationError(f"{pair} are not two different measures")
    name_columns = (
        split(lit(" ".join(measure_names).upper()), " ")[col("pair")]
        for measure_names in zip(*pairs)
    )
    stats = pairwise_stats(
        with_data_year(readings), [YEAR_COLUMN], pairs, _ZERO_VARIANCE_TOLERANCE
    )
    return stats.select(
        YEAR_COLUMN,
        *(
            column.alias(f"variable_{suffix}")
            for column, suffix in zip(name_columns, "ab")
        ),
        *stats.columns[2:],
    )


def compute_dependence_by_model(readings: DataFrame) -> DataFrame:
    """Measure the monotonic, linear and functional dependence of normalised on raw values per model and attribute."""
    standardised_readings = readings.withColumn("model_code", upper("model_code"))
    group_keys = ["model_code", "attribute_id"]
    pair_counts = materialize(
        count_pairs(
            standardised_readings,
            ["model_code"],
            get_measure_pairs(ATTRIBUTES),
            "attribute_id",
        )
    )
    linear_stats = pairwise_stats(pair_counts, group_keys, [("a", "b")], weight="rows")
    return null_safe_join(
        rank_dependence(pair_counts, group_keys), linear_stats, group_keys
    ).select(
        *group_keys,
        "paired_rows",
        col("distinct_a").alias("distinct_raw"),
        col("distinct_b").alias("distinct_normalized"),
        "rank_correlation",
        col("correlation").alias("linear_correlation"),
        col("a_determines_b").alias("raw_determines_normalized"),
    )


def _attribute_for_pair(attributes: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, attributes))})[pair]")
