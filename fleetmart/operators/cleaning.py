"""Row filters that prepare data for analysis. Values are never imputed or modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, upper

from fleetmart.functions.nulls import any_not_null
from fleetmart.operators.checks import check_unique
from fleetmart.sources.workspace import materialize


def with_wide_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``df.withColumn(name, expr)``, for an expression that references many columns.

    The single-element explode stops Spark from fusing this projection with the next step. The combined
    generated method could be too large for the JVM to compile.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def where_wide(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, for a predicate over many columns that usually short-circuits early.

    A filter decodes every referenced column up front, whereas a projection decodes only those it
    evaluates. Pushdown of other predicates and column pruning still apply.
    """
    return with_wide_column(df, "_met", condition).filter("_met").drop("_met")


def drop_empty_rows(df: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Drop rows in which every measure is null. Partially null rows are kept unchanged."""
    return where_wide(df, any_not_null(measure_cols))


def quarantine_empty_rows(
    df: DataFrame, measure_cols: Sequence[str], reason: str
) -> DataFrame:
    """Return exactly the rows that ``drop_empty_rows`` removes, tagged with an ``audit_reason``."""
    return where_wide(df, ~any_not_null(measure_cols)).withColumn(
        "audit_reason", lit(reason)
    )


def in_cohort(column: str, code: str) -> Column:
    """Test whether ``column`` equals ``code``, ignoring case. Whitespace is significant, and null never matches."""
    return upper(column) == code.upper()


def drop_repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop every row with a duplicate key, including the first occurrence.

    Duplicate keys are computed from the key columns alone and materialised. If they are small enough to
    broadcast, the other columns are not shuffled; otherwise adaptive query execution handles key skew.
    """
    return df.join(
        materialize(check_unique(df, key_cols).select(*key_cols)),
        list(key_cols),
        "left_anti",
    )
