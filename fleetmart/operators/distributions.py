"""Frequency distributions over categories and entities."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    row_number,
)

from fleetmart.functions.numeric import rounded_percent
from fleetmart.functions.sql_text import quoted
from fleetmart.operators.columnwise import stack, unpivot, variable_label
from fleetmart.operators.ranking import top_per_group, with_totals

# Each HyperLogLog sketch has 2^14 registers, for a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def group_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    category_col: str,
    entity_col: str,
    date_col: str,
    in_focus: Column,
) -> DataFrame:
    """Compute record and entity counts, date range and percentage per value of a low-cardinality ``category_col``.

    ``in_focus`` is a predicate on that column; matching values rank first.
    """
    stats_df = df.groupBy(*group_cols, category_col).agg(
        count("*").alias("record_count"),
        count_distinct(entity_col).alias("entity_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
    group_window = Window.partitionBy(*group_cols)
    rank_window = group_window.orderBy(
        desc("in_focus"), desc("record_count"), asc_nulls_last(category_col)
    )
    return stats_df.withColumn("in_focus", in_focus.eqNullSafe(True)).select(
        "*",
        rounded_percent("record_count", F.sum("record_count").over(group_window)).alias(
            "record_percent"
        ),
        row_number().over(rank_window).alias("display_rank"),
    )


def top_entities(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    attribute: str,
    time_col: str,
    limit: int,
) -> DataFrame:
    """Return the most frequent keys per group, with distinct attribute count and time range. Ties break by key."""
    stats_df = df.groupBy(*group_cols, key).agg(
        count("*").alias("record_count"),
        count_distinct(attribute).alias("attribute_count"),
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
    )
    return top_per_group(
        stats_df, group_cols, [desc("record_count"), asc_nulls_last(key)], limit, "rank"
    )


def category_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of every non-null value in each string column."""
    values_df = unpivot(df, [], columns).dropna().withColumnRenamed("value", "category")
    counts_df = values_df.groupBy("variable", "category").agg(
        count("*").alias("record_count")
    )
    return _with_share(counts_df, ["variable"])


def event_timeline(df: DataFrame, date_col: str) -> DataFrame:
    """Return the daily ``event_count`` in date order, omitting days without events."""
    return (
        df.dropna(subset=date_col)
        .groupBy(date_col)
        .agg(count("*").alias("event_count"))
        .orderBy(date_col)
    )


def cooccurrence(df: DataFrame, columns: Sequence[str], limit: int = 200) -> DataFrame:
    """Return the top co-occurring values per pair of string columns. Percentages are computed before ``limit``."""
    specs = [
        {
            "variable_a": variable_label(a),
            "variable_b": variable_label(b),
            "value_a": quoted(a),
            "value_b": quoted(b),
        }
        for a, b in combinations(columns, 2)
    ]
    variables = ["variable_a", "variable_b"]
    values = ["value_a", "value_b"]
    counts_df = (
        stack(df, [], specs)
        .dropna()
        .groupBy(*variables, *values)
        .agg(count("*").alias("record_count"))
    )
    sort_order = [desc("record_count"), *map(asc, values)]
    return top_per_group(
        _with_share(counts_df, variables), variables, sort_order, limit, "pair_rank"
    ).select(*variables, "pair_rank", *values, "record_count", "record_percent")


def approx_distinct_by_period(
    df: DataFrame, group_cols: Sequence[str], period_col: str, key: str
) -> DataFrame:
    """Compute ``row_count`` and a distinct key ``estimate`` per period, plus a rollup row with a null period.

    Only HyperLogLog sketches are shuffled, and the rollup merges the per-period sketches.
    """
    sketches_df = df.groupBy(*group_cols, period_col).agg(
        count("*").alias("rows"), hll_sketch_agg(key, _SKETCH_BITS).alias("sketch")
    )
    merged_df = sketches_df.groupingSets(
        [[*group_cols, period_col], list(group_cols)], *group_cols, period_col
    ).agg(F.sum("rows").alias("row_count"), hll_union_agg("sketch").alias("sketch"))
    # An unmerged sketch's estimate depends on input order; a self-union makes it order-independent.
    return merged_df.select(
        *group_cols,
        period_col,
        "row_count",
        hll_sketch_estimate(hll_union("sketch", "sketch")).alias("estimate"),
    )


def _with_share(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``record_percent`` within each group. Group values are column names, so cardinality is low."""
    with_totals_df = with_totals(
        counts_df, group_cols, few_groups=True, _total=F.sum("record_count")
    )
    return with_totals_df.withColumn(
        "record_percent", rounded_percent("record_count", "_total")
    ).drop("_total")
