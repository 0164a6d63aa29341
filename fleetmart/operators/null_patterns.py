"""Analyse null patterns: the combinations of columns that are null in the same row.

``count_patterns`` scans the input once and counts rows per array of null flags. The other
operators work on those counts, so patterns are rendered as text only after aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    posexplode_outer,
    sha2,
    size,
    when,
)

from fleetmart.functions.nulls import null_flags
from fleetmart.functions.numeric import percent, rounded_percent
from fleetmart.functions.records import join_sorted_array
from fleetmart.functions.sql_text import any_of
from fleetmart.operators.columnwise import variable_label
from fleetmart.operators.ranking import rank_all, top_per_group, with_totals


def count_patterns(
    df: DataFrame,
    by: Sequence[Column | str],
    columns: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``row_count`` and any extra aggregates per group and ``null_flags`` array (one flag per column)."""
    return df.groupBy(*by, null_flags(columns).alias("null_flags")).agg(
        count("*").alias("row_count"), *extra_aggs
    )


def pattern_json(columns: Sequence[str]) -> Column:
    """Render ``null_flags`` as a JSON array of the null columns' upper-case names."""
    names = ", ".join(map(variable_label, columns))
    return expr(
        f"to_json(filter(array({names}), (name, position) -> null_flags[position]))"
    )


def pattern_size() -> Column:
    """Count the flags set in ``null_flags``."""
    return size(array_remove("null_flags", False))


def describe_patterns(
    counts: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``null_columns``, ``null_column_count`` and ``record_count`` for each pattern."""
    return counts.select(
        *by,
        pattern_json(columns).alias("null_columns"),
        pattern_size().alias("null_column_count"),
        col("row_count").alias("record_count"),
    )


def rank_patterns(
    counts: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Rank all patterns in each group by descending number of null columns."""
    patterns = describe_patterns(counts, by, columns)
    order_by = [desc("null_column_count"), desc("record_count"), asc("null_columns")]
    ranked = rank_all(
        patterns, by, order_by, rank="pattern_rank", size="observed_pattern_count"
    )
    return ranked.select(
        *patterns.columns, "observed_pattern_count", col("pattern_rank").cast("int")
    )


def null_count_distribution(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's patterns and rows by number of null columns."""
    distribution = counts.groupBy(*by, pattern_size().alias("null_column_count")).agg(
        count("*").alias("observed_combinations"),
        F.sum("row_count").alias("record_count"),
    )
    total = F.sum("record_count").over(Window.partitionBy(*by))
    return distribution.withColumn(
        "record_percent", rounded_percent("record_count", total)
    )


def top_patterns(
    counts: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    top_n: int,
    few_groups: bool = True,
    **totals: Column,
) -> DataFrame:
    """Return the ``top_n`` most frequent patterns in each group, breaking ties by pattern ID.

    Adds ``null_pattern``, its SHA-256 ``null_pattern_id``, ``pattern_rank`` and ``rows_so_far``, plus
    ``group_rows`` and any other totals, which are computed before the top-N filter. ``few_groups`` is
    passed to ``with_totals`` and is safe when grouping by period.
    """
    patterns = (
        with_totals(counts, by, few_groups, group_rows=F.sum("row_count"), **totals)
        .withColumn("null_pattern", pattern_json(columns))
        .withColumn("null_pattern_id", sha2("null_pattern", 256))
    )
    ranked = top_per_group(
        patterns, by, [desc("row_count"), asc("null_pattern_id")], top_n, "pattern_rank"
    )
    return ranked.withColumn(
        "rows_so_far",
        F.sum("row_count").over(Window.partitionBy(*by).orderBy("pattern_rank")),
    )


def group_null_patterns(
    counts: DataFrame,
    period_col: str,
    group_col: str,
    columns: Sequence[str],
    top_n: int = 10,
) -> DataFrame:
    """Return each model's most frequent patterns per period, with the model's share of each pattern's rows."""
    counts_with_totals = with_totals(
        counts, [period_col, "null_flags"], pattern_rows=F.sum("row_count")
    )
    return top_patterns(
        counts_with_totals, [period_col, group_col], columns, top_n, few_groups=False
    ).select(
        period_col,
        group_col,
        "pattern_rank",
        "null_pattern_id",
        "null_pattern",
        "row_count",
        col("group_rows").alias("model_rows"),
        "pattern_rows",
        rounded_percent("row_count", "group_rows").alias("model_percent"),
        rounded_percent("row_count", "pattern_rows").alias("model_share_of_pattern"),
        rounded_percent("rows_so_far", "group_rows").alias("cumulative_model_percent"),
    )


def dominant_patterns(
    ranked: DataFrame,
    period_col: str,
    group_col: str,
    focus_model: str,
    threshold: float = 80,
) -> DataFrame:
    """Summarise each model's top-ranked pattern from ``group_null_patterns``.

    A pattern is strongly associated with a model if each covers at least ``threshold`` percent of the other's rows.
    ``focus_pattern_rows`` counts the model's rows that have the top pattern of ``focus_model``.
    """
    is_top = col("pattern_rank") == 1
    focus_ids = ranked.filter(is_top & (col(group_col) == focus_model)).select(
        period_col, col("null_pattern_id").alias("_focus")
    )
    focus_rows = (col("null_pattern_id") == col("_focus")).cast("bigint") * col(
        "row_count"
    )
    pattern_cols = ["null_pattern_id", "model_percent", "model_share_of_pattern"]
    dominant = (
        ranked.join(focus_ids, period_col, "left")
        .groupBy(period_col, group_col)
        .agg(
            *(F.max(when(is_top, col(name))).alias(name) for name in pattern_cols),
            F.sum(focus_rows).alias("focus_pattern_rows"),
        )
    )
    previous_id = F.max("null_pattern_id").over(
        Window.partitionBy(group_col).orderBy(period_col).rangeBetween(-1, -1)
    )
    return dominant.select(
        period_col,
        group_col,
        *pattern_cols,
        (least("model_percent", "model_share_of_pattern") >= threshold).alias(
            "strongly_associated"
        ),
        (col("null_pattern_id") != previous_id).alias("changed"),
        "focus_pattern_rows",
    )


def pattern_coverage(
    counts: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    top_n: int = 100,
    goal_percent: float = 90,
) -> DataFrame:
    """Return the top patterns with their cumulative coverage and the number needed to reach ``goal_percent``."""
    coverage = top_patterns(counts, by, columns, top_n).select(
        *by,
        "pattern_rank",
        "null_pattern_id",
        "null_pattern",
        "row_count",
        "group_rows",
        rounded_percent("row_count", "group_rows").alias("group_percent"),
        rounded_percent("rows_so_far", "group_rows").alias("cumulative_percent"),
    )
    below_goal_count = count_if(col("cumulative_percent") < goal_percent).over(
        Window.partitionBy(*by)
    )
    return coverage.withColumn("patterns_for_goal", (below_goal_count + 1).cast("int"))


def pattern_overlap(counts: DataFrame, period_col: str, periods: Sequence) -> DataFrame:
    """Count, per period, the patterns common to all ``periods`` and the rows they cover."""
    is_shared = count("*").over(Window.partitionBy("null_flags")) == len(periods)
    shared_rows = F.sum(when(col("shared"), col("row_count")).otherwise(0))
    return (
        counts.filter(col(period_col).isin(*periods))
        .withColumn("shared", is_shared)
        .groupBy(period_col)
        .agg(
            count("*").alias("pattern_count"),
            count_if("shared").alias("shared_pattern_count"),
            F.sum("row_count").alias("total_rows"),
            shared_rows.alias("shared_rows"),
            percent(shared_rows, F.sum("row_count")).alias("coverage_percent"),
        )
    )


def null_structure(
    counts: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    pairs: Mapping[int, tuple[str, str]],
    typical_null_counts: Sequence[int],
) -> DataFrame:
    """Count each group's rows with a typical null count, all measures null, or only one value of a pair null."""
    flags = {
        key: [f"null_flags[{columns.index(name)}]" for name in pair]
        for key, pair in sorted(pairs.items())
    }
    mismatched_keys_sql = ", ".join(
        f"if({a} != {b}, {key}, NULL)" for key, (a, b) in flags.items()
    )
    classified = counts.select(
        *by,
        "row_count",
        pattern_size().isin(*typical_null_counts).alias("usual"),
        (~expr(any_of(f"NOT ({a} AND {b})" for a, b in flags.values()))).alias("empty"),
        expr(f"array_compact(array({mismatched_keys_sql}))").alias("split"),
    ).select("*", posexplode_outer("split").alias("position", "split_key"))
    # The explode yields one row per mismatched pair; use only each pattern's first row to avoid double counting.
    is_first_row = coalesce("position", lit(0)) == 0

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(is_first_row & condition, col("row_count")).otherwise(0))

    total = count_rows_where(lit(True))
    is_mismatched = col("split_key").isNotNull()
    return classified.groupBy(*by).agg(
        total.alias("total_rows"),
        count_rows_where(col("usual")).alias("main_rows"),
        percent(count_rows_where(col("usual")), total).alias("main_percent"),
        count_rows_where(col("empty")).alias("all_null_rows"),
        percent(count_rows_where(col("empty")), total).alias("all_null_percent"),
        count_if(is_first_row & is_mismatched).alias("mismatched_patterns"),
        count_rows_where(is_mismatched).alias("mismatched_rows"),
        join_sorted_array(collect_set("split_key")).alias("mismatched_attributes"),
    )
