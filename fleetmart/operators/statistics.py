"""Descriptive statistics of numeric columns, per group. All functions except ``sample_pairs`` use every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    rint,
    shiftrightunsigned,
    signum,
    sqrt,
    try_divide,
    var_samp,
    when,
    xxhash64,
)

from fleetmart.functions.nulls import all_not_null
from fleetmart.functions.numeric import decimal_difference, rounded_percent
from fleetmart.operators.columnwise import partial_value_counts, unpivot
from fleetmart.operators.merge import null_safe_join, anti_join
from fleetmart.operators.ranking import running_totals, top_per_group
from fleetmart.sources.workspace import materialize

# When the mean is this many standard deviations from zero, a variance computed in doubles starts to lose precision.
_CENTERING_THRESHOLD = 1e4


def univariate_stats(
    rows: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute counts, exact min/max, mean, and sample variance and standard deviation of each decimal column.

    ``group_by`` names the period columns. Moments are computed in doubles, so large counters cannot
    overflow a sum. Only columns whose spread is too small relative to their mean for double precision
    get a second pass, centered on their minimum.
    """
    group_keys = [*group_by, "variable"]
    moments = materialize(value_moments(unpivot(rows, group_by, columns), group_keys))
    low_variance_groups = moments.filter(
        (col("minimum") < col("maximum"))
        & (F.abs("mean") > _CENTERING_THRESHOLD * sqrt("variance"))
    ).select(*group_keys, col("minimum").alias("origin"))
    if variables_to_center := {row.variable for row in low_variance_groups.collect()}:
        long_df = unpivot(
            rows,
            group_by,
            [name for name in columns if name.upper() in variables_to_center],
        )
        centered_moments = value_moments(
            null_safe_join(long_df, broadcast(low_variance_groups), group_keys),
            group_keys,
            "origin",
        )
        moments = anti_join(moments, low_variance_groups, group_keys).unionByName(
            centered_moments
        )
    null_count = col("total_rows") - col("non_null_rows")
    # Merging partial moments introduces rounding error, so force the variance of a constant column to exactly 0.
    variance = col("variance") * (col("minimum") < col("maximum")).cast("int")
    return moments.select(
        *group_by,
        "variable",
        "total_rows",
        "non_null_rows",
        null_count.alias("null_rows"),
        rounded_percent(null_count, "total_rows").alias("null_percent"),
        "minimum",
        "maximum",
        "mean",
        sqrt(variance).alias("standard_deviation"),
        variance.alias("sample_variance"),
    )


def value_moments(
    long_df: DataFrame, group_keys: Sequence[str], origin_col: str | None = None
) -> DataFrame:
    """Compute counts, min/max, mean and sample variance of ``value``, optionally taking moments about ``origin_col``."""
    double_value = (
        decimal_difference("value", origin_col)
        if origin_col
        else col("value").cast("double")
    )
    return long_df.groupBy(*group_keys).agg(
        F.count("*").alias("total_rows"),
        F.count("value").alias("non_null_rows"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        (
            avg(double_value) + (F.min(origin_col).cast("double") if origin_col else 0)
        ).alias("mean"),
        var_samp(double_value).alias("variance"),
    )


def exact_summaries(long_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the ``count``, ``minimum``, exact ``median`` and sample ``deviation`` of the decimal ``value`` per group.

    ``above_minimum`` is the mean minus the minimum, which preserves precision for large counters. The
    median comes from cumulative counts over range partitions, so no task holds an entire group.
    """
    value_counts = materialize(
        long_df.dropna(subset="value")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("rows"))
    )
    minimums = materialize(
        value_counts.groupBy(*group_keys).agg(F.min("value").alias("minimum"))
    )
    ranked = null_safe_join(
        running_totals(value_counts, group_keys, [col("value")], ["rows"]),
        minimums,
        group_keys,
    )
    frequency = col("rows")
    cumulative_count = col("rows_so_far")
    total_count = col("rows_in_all")
    offset = decimal_difference("value", "minimum")
    is_median = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - frequency) <= total_count
    )
    count = F.sum(frequency)
    mean = F.sum(frequency * offset) / F.sum(frequency)
    sum_of_squares = greatest(
        F.sum(frequency * offset * offset) - count * mean * mean, lit(0.0)
    )
    return ranked.groupBy(*group_keys, "minimum").agg(
        count.alias("count"),
        mean.alias("above_minimum"),
        avg(when(is_median, col("value").cast("double"))).alias("median"),
        sqrt(try_divide(sum_of_squares, count - 1)).alias("deviation"),
    )


def rank_dependence(pair_counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute distinct counts, Spearman's correlation and whether ``a`` functionally determines ``b``, per group.

    ``pair_counts`` is the materialized output of ``count_pairs``, with non-null ``a`` and ``b``.
    Ties get their average rank, derived from cumulative counts.
    """
    ranked, frequency = pair_counts, col("rows")
    for side in ("a", "b"):
        value_counts = pair_counts.groupBy(*group_keys, side).agg(
            F.sum(frequency).alias("rows"), F.count("*").alias(f"partners_{side}")
        )
        # Twice the offset of the value's average rank from the middle rank.
        centered_rank = (
            (2 * col("rows_so_far") - frequency - col("rows_in_all"))
            .cast("double")
            .alias(f"rank_{side}")
        )
        ranks = running_totals(value_counts, group_keys, [col(side)], ["rows"]).select(
            *group_keys, side, f"partners_{side}", centered_rank
        )
        ranked = null_safe_join(ranked, materialize(ranks), [*group_keys, side])
    a, b = col("rank_a"), col("rank_b")
    correlation = try_divide(
        F.sum(frequency * a * b),
        sqrt(F.sum(frequency * a * a) * F.sum(frequency * b * b)),
    )
    return ranked.groupBy(*group_keys).agg(
        *(count_distinct(side).alias(f"distinct_{side}") for side in ("a", "b")),
        when(F.abs(correlation) > 1, signum(correlation))
        .otherwise(correlation)
        .alias("rank_correlation"),
        (F.max("partners_a") == 1).alias("a_determines_b"),
    )


def box_plot_stats(
    rows: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    accuracy: int = 1000,
) -> DataFrame:
    """Compute each column's exact non-null count and min/max, and quartiles with a rank error of at most 1/accuracy."""
    long_df = (
        unpivot(rows, group_by, columns)
        .dropna(subset="value")
        .withColumn("value", col("value").cast("double"))
    )
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long_df.groupBy(*group_by, "variable").agg(
        F.count("*").alias("non_null_rows"),
        F.min("value").alias("minimum"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(["q1", "median", "q3"])
        ),
        F.max("value").alias("maximum"),
    )


def histogram(
    rows: DataFrame, group_by: Sequence[str], columns: Sequence[str], bins: int = 40
) -> DataFrame:
    """Compute the non-empty equal-width buckets of each decimal column, with each bucket's observed min/max.

    A value on an edge belongs to the upper bucket and the maximum to the last. ``group_by`` names the
    period columns, so the first-pass bounds are small enough to broadcast and only bucket totals are
    shuffled. Buckets are assigned in doubles unless a value is within rounding error of an edge.
    The input is scanned once, and both passes run over its pre-aggregated value counts.
    """
    group_keys = [*group_by, "variable"]
    value_counts = materialize(partial_value_counts(rows, group_by, columns))
    value, low, high = map(col, ("value", "low", "high"))
    bounds = (
        value_counts.groupBy(*group_keys)
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
        .withColumns(
            {
                "start": low.cast("double"),
                "scale": try_divide(lit(bins), decimal_difference("high", "low")),
                "size": greatest(-low.cast("double"), high.cast("double")),
            }
        )
    )
    position = (value.cast("double") - col("start")) * col("scale")
    bucket = (
        when(value == low, 1)
        .when(value == high, bins)
        .when(
            F.abs(position - rint(position)) > 1e-14 * col("size") * col("scale"),
            floor(position) + 1,
        )
        .otherwise(_bin_index(bins) + 1)
    )
    with_bounds = null_safe_join(
        value_counts, broadcast(materialize(bounds)), group_keys
    )
    return with_bounds.groupBy(*group_keys, bucket.cast("int").alias("bucket")).agg(
        F.min(value).alias("bin_min"),
        F.max(value).alias("bin_max"),
        F.sum("cells").alias("row_count"),
    )


def sample_pairs(
    rows: DataFrame,
    group_by: Sequence[str],
    row_key: Sequence[str],
    column_pair: tuple[str, str],
    percent: float = 0.05,
    seed: int = 2018,
    limit: int = 10_000,
) -> DataFrame:
    """Take a Bernoulli sample of the rows where both columns are non-null, at most ``limit`` per group.

    Sampling uses a hash of the row key, so it is deterministic across partitionings and task retries.
    """
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *row_key), 11) / 2.0**53
    candidates = rows.filter(all_not_null(column_pair)).select(
        *row_key, *group_by, *column_pair, uniform_hash.alias("_draw")
    )
    sampled = candidates.filter(col("_draw") < percent / 100)
    return top_per_group(
        sampled, group_by, [col(name) for name in ("_draw", *row_key)], limit, "_rank"
    ).drop("_draw", "_rank")


def _bin_index(bins: int) -> Column:
    """Compute ``floor(bins * (value - low) / (high - low))`` exactly over the full decimal range.

    If the products overflow 38 digits, find the nearest edge in doubles, then determine which side
    of it the value is on from the high-order and low-order digits separately.
    """
    radix = "100000000000000BD"
    nearest_edge = f"CAST(round({bins} * (double(value) - double(low)) / (double(high) - double(low))) AS INT)"

    def build_edge_offset_sql(digits_template: str) -> str:
        value, low, high = (
            digits_template.format(name) for name in ("value", "low", "high")
        )
        return f"{bins} * ({value} - {low}) - {nearest_edge} * ({high} - {low})"

    upper_offset = build_edge_offset_sql(f"CAST({{}} div {radix} AS DECIMAL(19, 0))")
    lower_offset = build_edge_offset_sql(f"({{}} % {radix})")
    edge_offset = f"CAST(greatest(-{8 * bins}, least({8 * bins}, {upper_offset})) AS INT) * {radix} + ({lower_offset})"
    return expr(f"""CASE WHEN try_multiply(try_subtract(high, low), {bins}) IS NOT NULL
                 THEN ((value - low) * {bins}) div (high - low)
                 ELSE {nearest_edge} - CAST({edge_offset} < 0 AS INT) END""")
