"""Per-column missingness reports. These count nulls and shuffle only the aggregated totals.

An optional ``weight_col`` holds frequency weights: each row represents that many rows with the same null pattern.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    when,
)

from fleetmart.functions.numeric import percent
from fleetmart.functions.sql_text import quoted
from fleetmart.operators.columnwise import aggregate_each, variable_label


def non_null_counts(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return the row count (``rows``) and non-null count (``filled``) per group and column (``variable``)."""
    agg_specs = [
        {
            "variable": variable_label(name),
            "filled": _non_null_count_sql(quoted(name), weight_col),
            "rows": _non_null_count_sql("1", weight_col),
        }
        for name in columns
    ]
    return aggregate_each(df, by, agg_specs, per_scan=40)


def null_counts(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return the columns that contain nulls in each group, ranked by null count."""
    counts = non_null_counts(df, by, columns, weight_col).withColumn(
        "null_rows", col("rows") - col("filled")
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("null_rows"), "variable")
    return counts.filter(col("null_rows") > 0).select(
        *by,
        "variable",
        "null_rows",
        percent("null_rows", "rows").alias("null_percent"),
        row_number().over(rank_window).alias("null_rank"),
    )


def pair_availability(
    df: DataFrame,
    by: Sequence[str],
    pairs: Mapping[int, tuple[str, str]],
    cohort: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Report how often each attribute's raw (r) and normalised (n) values are non-null in the cohort.

    A value is structurally unavailable if it is always null in the cohort but reported outside it.
    Rows where ``cohort`` is null count as neither inside nor outside the cohort.
    """

    def sum_for_cohort(name: str, in_cohort: bool) -> Column:
        return F.sum(when(col("_cohort") == in_cohort, col(name)).otherwise(0))

    cohort_size = sum_for_cohort("rows", True)
    matching_count = sum_for_cohort("agreeing", True)
    cohort_aggs = []
    other_aggs = []
    unavailable_flags = []
    for prefix in ("r", "n"):
        non_null_count = sum_for_cohort(prefix, True)
        other_count = sum_for_cohort(prefix, False)
        cohort_aggs += [
            (cohort_size - non_null_count).alias(f"{prefix}_null_count"),
            non_null_count.alias(f"{prefix}_non_null_count"),
            percent(cohort_size - non_null_count, cohort_size).alias(
                f"{prefix}_null_percent"
            ),
        ]
        other_aggs.append(other_count.alias(f"{prefix}_other_count"))
        unavailable_flags.append(
            ((cohort_size > 0) & (non_null_count == 0) & (other_count > 0)).alias(
                f"{prefix}_structurally_unavailable"
            )
        )
    return (
        _pair_counts(df, by, pairs, cohort, weight_col)
        .groupBy(*by, "attribute_id")
        .agg(
            *cohort_aggs,
            matching_count.alias("same_missingness_count"),
            percent(matching_count, cohort_size).alias("same_missingness_percent"),
            ((cohort_size > 0) & (matching_count == cohort_size)).alias(
                "missingness_always_matches"
            ),
            *other_aggs,
            *unavailable_flags,
        )
    )


def absent_attributes(
    df: DataFrame, period_col: str, pairs: Mapping[int, tuple[str, str]], cohort: Column
) -> DataFrame:
    """List, per attribute, the periods in which neither value is reported, overall and within the cohort."""
    is_reported = col("r") + col("n") > 0
    availability = (
        _pair_counts(df, [period_col], pairs, cohort)
        .groupBy("attribute_id", period_col)
        .agg(
            bool_or(is_reported).alias("anyone"),
            bool_or(is_reported & col("_cohort").eqNullSafe(True)).alias("cohort"),
        )
    )
    # Emit a row for every attribute, even if the input is empty.
    attributes = df.sparkSession.range(1).select(
        explode(lit(list(pairs))).alias("attribute_id")
    )

    def collect_absent_periods(reported_col: str) -> Column:
        return sort_array(collect_set(when(~col(reported_col), col(period_col))))

    return (
        availability.unionByName(attributes, allowMissingColumns=True)
        .groupBy("attribute_id")
        .agg(
            collect_absent_periods("anyone").alias("absent_periods"),
            collect_absent_periods("cohort").alias("cohort_absent_periods"),
            (count_if("anyone") > 0).alias("reported"),
            (count_if("cohort") > 0).alias("reported_by_cohort"),
        )
    )


def _non_null_count_sql(expr: str, weight_col: str | None) -> str:
    """Build a SQL aggregate that counts the rows where ``expr`` is not null, optionally weighted."""
    return (
        f"sum(if({expr} IS NULL, 0L, {quoted(weight_col)}))"
        if weight_col
        else f"count({expr})"
    )


def _pair_counts(
    df: DataFrame,
    by: Sequence[str],
    pairs: Mapping[int, tuple[str, str]],
    cohort: Column,
    weight_col: str | None = None,
) -> DataFrame:
    agg_specs = [
        {
            "attribute_id": str(attribute_id),
            "rows": _non_null_count_sql("1", weight_col),
            "r": _non_null_count_sql(quoted(raw), weight_col),
            "n": _non_null_count_sql(quoted(normalised), weight_col),
            "agreeing": _non_null_count_sql(
                f"if(({quoted(raw)} IS NULL) = ({quoted(normalised)} IS NULL), 1, NULL)",
                weight_col,
            ),
        }
        for attribute_id, (raw, normalised) in pairs.items()
    ]
    return aggregate_each(
        df.withColumn("_cohort", cohort), [*by, "_cohort"], agg_specs, per_scan=17
    )
