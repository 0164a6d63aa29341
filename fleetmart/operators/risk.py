"""Measure the association between missing values and a binary (0/1) target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, row_number

from fleetmart.functions.numeric import percent, rounded_percent
from fleetmart.operators.missingness import non_null_counts
from fleetmart.operators.null_patterns import count_patterns, top_patterns
from fleetmart.sources.workspace import materialize


def pattern_risk(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    target_col: str,
    top_n: int = 100,
    threshold: float = 2,
) -> DataFrame:
    """Compare the target rate of each group's most frequent null patterns with the group's baseline rate."""
    counts = materialize(
        count_patterns(df, by, columns, F.sum(target_col).alias("hits"))
    )
    row_count, positives, group_rows, group_positives = (
        col(name).cast("decimal(18,0)")
        for name in ("row_count", "hits", "group_rows", "group_hits")
    )
    # Subtract over a common denominator so that rounding applies to the exact difference between the rates.
    rate_diff = rounded_percent(
        (positives * group_rows - group_positives * row_count).cast("double"),
        (row_count * group_rows).cast("double"),
    )
    return top_patterns(counts, by, columns, top_n, group_hits=F.sum("hits")).select(
        *by,
        "pattern_rank",
        "null_pattern_id",
        "null_pattern",
        col("row_count").alias("total_observations"),
        (col("row_count") - col("hits")).alias("target_0_count"),
        col("hits").alias("target_1_count"),
        rounded_percent("hits", "row_count").alias("failure_rate_percent"),
        rounded_percent("group_hits", "group_rows").alias("baseline_percent"),
        rate_diff.alias("difference_pp"),
        rounded_percent("row_count", "group_rows").alias("observation_percent"),
        (F.abs(rate_diff) >= threshold).alias("substantial_difference"),
    )


def largest_deviations(
    risk_df: DataFrame, by: Sequence[str], top_n: int = 15
) -> DataFrame:
    """Return the dominant pattern from ``pattern_risk`` as rank 0, then the ``top_n`` furthest from the baseline."""
    window = Window.partitionBy(*by).orderBy(
        col("pattern_rank") != 1, F.abs("difference_pp").desc(), "pattern_rank"
    )
    return risk_df.select(
        *by,
        (row_number().over(window) - 1).alias("deviation_rank"),
        "pattern_rank",
        "null_pattern_id",
        "total_observations",
        "target_1_count",
        "failure_rate_percent",
        "baseline_percent",
        "difference_pp",
        "observation_percent",
    ).filter(col("deviation_rank") <= top_n)


def missingness_risk(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], target_col: str
) -> DataFrame:
    """Compare the target rate between each column's null and non-null rows, for groups that have both."""
    present = col("filled")
    missing = col("rows") - col("filled")
    null_rate, present_rate = (
        percent(F.sum(count * col(target_col)), F.sum(count))
        for count in (missing, present)
    )
    rates = (
        non_null_counts(df, [*by, target_col], columns)
        .groupBy(*by, "variable")
        .agg(
            F.sum(missing).alias("null_observations"),
            F.sum(present).alias("present_observations"),
            null_rate.alias("rate_when_null_percent"),
            present_rate.alias("rate_when_present_percent"),
            (null_rate - present_rate).alias("null_minus_present_pp"),
        )
    )
    return rates.filter(least("null_observations", "present_observations") > 0)
