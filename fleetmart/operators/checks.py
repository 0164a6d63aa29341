"""Data quality checks.

``check_*`` functions return the rows that violate a rule, so an empty result means the check passed.
``count_*`` functions aggregate checks to ``(table_name, test, failures)``, and ``build_test_report``
turns those counts into a report. ``require_*`` functions validate only the schema and raise on failure.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    explode_outer,
    expr,
    lag,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from fleetmart.errors import ValidationError
from fleetmart.functions.nulls import all_not_null
from fleetmart.functions.sql_text import sql_literal, quoted
from fleetmart.operators.sets import union_all


def check_rules(
    df: DataFrame, id_cols: Sequence[Column | str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and violated ``rule``. Each condition is true for rows that violate it."""
    violated_rules = array(
        *(when(condition, name) for name, condition in rules.items())
    )
    return df.select(*id_cols, explode_outer(violated_rules).alias("rule")).filter(
        col("rule").isNotNull()
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column."""
    return df.filter(~all_not_null(columns))


def check_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, treating nulls as equal."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Iterable
) -> DataFrame:
    """Return rows whose value is not in ``accepted_values``. Nulls are ignored."""
    return df.filter(~col(column).isin(*accepted_values))


def check_relationship(
    df: DataFrame, foreign_key: str, dimension_df: DataFrame, dimension_key: str
) -> DataFrame:
    """Return foreign key values missing from the dimension, with their ``row_count``. Nulls are ignored.

    Rows are aggregated by key before the join, so a hot key is looked up only once.
    """
    key_counts_df = (
        df.filter(col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(count("*").alias("row_count"))
    )
    return key_counts_df.join(
        dimension_df.select(col(dimension_key).alias(foreign_key)),
        foreign_key,
        "left_anti",
    )


def check_date_key(
    df: DataFrame, key_col: str, date_col: str, calendar_df: DataFrame
) -> DataFrame:
    """Return (key, date) pairs missing from the date dimension, with their ``row_count``."""
    pair_counts_df = df.groupBy(key_col, date_col).agg(count("*").alias("row_count"))
    valid_pairs_df = calendar_df.select(
        col("date_key").alias(key_col), col("full_date").alias(date_col)
    )
    return pair_counts_df.join(valid_pairs_df, [key_col, date_col], "left_anti")


def check_continuous_dates(
    df: DataFrame, date_col: str, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Return gaps where consecutive dates in a series are more than one day apart.

    Dates are deduplicated first, so each window partition has at most one row per calendar day.
    """
    dates_df = (
        df.select(*series_cols, col(date_col).alias("next_date"))
        .filter(col("next_date").isNotNull())
        .distinct()
    )
    previous_date = lag("next_date").over(
        Window.partitionBy(*series_cols).orderBy("next_date")
    )
    return (
        dates_df.select(*series_cols, previous_date.alias("previous_date"), "next_date")
        .withColumn("missing_days", datediff("next_date", "previous_date") - 1)
        .filter(col("missing_days") > 0)
    )


def count_failures(table: str, df: DataFrame, tests: Mapping[str, Column]) -> DataFrame:
    """Run several tests on one table in a single pass. Each test is an aggregate that counts failures."""
    return _aggregate_failures(
        df, {(table, test): failures for test, failures in tests.items()}
    )


def count_violations(
    table: str, test: str, violations_df: DataFrame, weight_col: str | None = None
) -> DataFrame:
    """Aggregate a check's result to a failure count: the row count, or the sum of ``weight_col`` if given."""
    return count_failures(
        table, violations_df, {test: F.sum(weight_col) if weight_col else count("*")}
    )


def count_key_failures(key_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows with a null key and the duplicated key values in each table.

    ``key_dfs`` maps each table name to a DataFrame of its key column. All tables share one shuffle.
    """
    all_keys_df = union_all(
        df.select(lit(table).alias("table"), df[0].cast("string").alias("key"))
        for table, df in key_dfs.items()
    )
    tests = {}
    for table, df in key_dfs.items():
        key_col = df.columns[0]
        table_filter = f"`table` = {sql_literal(table)}"
        tests[table, f"null_{key_col}"] = expr(
            f"sum(count) FILTER (WHERE {table_filter} AND key IS NULL)"
        )
        tests[table, f"duplicate_{key_col}"] = expr(
            f"count(key) FILTER (WHERE {table_filter} AND count > 1)"
        )
    return _aggregate_failures(all_keys_df.groupBy("table", "key").count(), tests)


def distinct_key_count(df: DataFrame, key_col: str) -> int:
    """Return the exact number of distinct non-null values of a wide key that is expected to be unique.

    If all 64-bit hashes are distinct, so are the keys. The full keys are shuffled only if a hash repeats.
    """
    keys_df = df.select(key_col).dropna()
    non_null_count, distinct_hash_count = keys_df.agg(
        count("*"), count_distinct(xxhash64(key_col))
    ).first()
    return (
        non_null_count
        if distinct_hash_count == non_null_count
        else keys_df.distinct().count()
    )


def count_lost_rows(
    table: str, target_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Reconcile row counts, reporting source rows minus target rows as the failure count."""
    signed_df = source_df.select(lit(1).alias("sign")).unionByName(
        target_df.select(lit(-1).alias("sign"))
    )
    return count_violations(table, "lost_rows", signed_df, "sign")


def build_test_report(
    count_dfs: Iterable[DataFrame], warnings: Collection[tuple[str, str]] = ()
) -> DataFrame:
    """Union the test counts and add ``status``: PASS, FAIL, or WARN for failing (table, test) pairs in ``warnings``."""
    status = when(col("failures") == 0, "PASS")
    for table, test in warnings:
        status = status.when(
            (col("table_name") == table) & (col("test") == test), "WARN"
        )
    return union_all(count_dfs).withColumn("status", status.otherwise("FAIL"))


def require_columns(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Select ``columns`` case-insensitively, aliased to the requested names. Raise if any are missing."""
    actual_names = {name.lower(): name for name in df.columns}
    if missing := [name for name in columns if name.lower() not in actual_names]:
        raise ValidationError(f"{table} lacks the columns {missing}")
    return df.selectExpr(
        *(f"{quoted(actual_names[name.lower()])} AS {quoted(name)}" for name in columns)
    )


def require_layout(
    actual_cols: Sequence[str], expected_cols: Sequence[str], table: str
) -> None:
    """Raise unless the column names and their order match ``expected_cols``, ignoring case."""
    actual = [name.lower() for name in actual_cols]
    expected = [name.lower() for name in expected_cols]
    if actual != expected:
        detail = sorted(set(actual) ^ set(expected)) or "their order"
        raise ValidationError(
            f"The {len(actual)} columns of {table} differ from the {len(expected)} expected in {detail}"
        )


def require_absent(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise if the table contains any of ``columns``, ignoring case."""
    if present := sorted(
        {name.lower() for name in df.columns} & {name.lower() for name in columns}
    ):
        raise ValidationError(f"{table} must not have the columns {present}")


def require_numeric(df: DataFrame, columns: Collection[str], table: str) -> None:
    """Raise if any of ``columns`` has a non-numeric type."""
    if non_numeric := [
        f.name
        for f in df.schema
        if f.name in columns and not isinstance(f.dataType, NumericType)
    ]:
        raise ValidationError(f"The columns {non_numeric} of {table} are not numeric")


def _aggregate_failures(
    df: DataFrame, tests: Mapping[tuple[str, str], Column]
) -> DataFrame:
    totals_df = df.agg(
        *(failures.alias(f"_{index}") for index, failures in enumerate(tests.values()))
    )
    stack_args = (
        f"{sql_literal(table)}, {sql_literal(test)}, coalesce(_{index}, 0L)"
        for index, (table, test) in enumerate(tests)
    )
    return totals_df.selectExpr(
        f"stack({len(tests)}, {', '.join(stack_args)}) AS (table_name, test, failures)"
    )
