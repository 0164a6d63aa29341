"""Unions and reconciliation checks that verify tables contain the same rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from fleetmart.functions.records import checksum
from fleetmart.functions.sql_text import quoted

_HASHED_PER_SCAN = 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def multiset_differences(
    expected: DataFrame, variants: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose count in a named variant differs from ``expected``, treating nulls as equal.

    The output has ``variant`` (its name), ``difference`` (MISSING or UNEXPECTED), the compared columns and
    ``copies`` (the absolute count difference). A single aggregation covers both directions for all variants.
    """
    dfs = [expected, *variants.values()]
    tagged = union_all(
        df.select(*columns, lit(index).alias("_side")) for index, df in enumerate(dfs)
    )
    count_diffs = [
        struct(
            lit(name).alias("variant"),
            (count_if(col("_side") == index) - count_if(col("_side") == 0)).alias(
                "_surplus"
            ),
        )
        for index, name in enumerate(variants, start=1)
    ]
    return (
        tagged.groupBy(*columns)
        .agg(array(*count_diffs).alias("_copies"))
        .select(*columns, inline("_copies"))
        .filter(col("_surplus") != 0)
        .select(
            "variant",
            when(col("_surplus") < 0, "MISSING")
            .otherwise("UNEXPECTED")
            .alias("difference"),
            *columns,
            F.abs("_surplus").alias("copies"),
        )
    )


def content_checksums(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    keys: Sequence[str] = (),
    **flags: Column,
) -> DataFrame:
    """Compute each group's order-independent ``content`` checksum and the number of rows matching each flag.

    ``content`` holds the row count and the sums of the high and low halves of the 64-bit row checksums,
    so only aggregates are shuffled. Given ``keys`` that identify a row, the other columns are hashed in
    batches, each with the keys. The JVM would not JIT-compile the code generated for a single scan of
    all columns, and would interpret it slowly instead.
    """
    value_cols = [name for name in columns if name not in keys]
    num_scans = max(1, -(-len(value_cols) // _HASHED_PER_SCAN)) if keys else 1

    def hash_column_batch(index: int) -> DataFrame:
        scan_flags = {
            name: lit(False) if index else flag
            for name, flag in {"_counts": lit(True), **flags}.items()
        }
        row_checksum = checksum([*keys, *value_cols[index::num_scans]], index).alias(
            "_checksum"
        )
        return df.select(
            *by, row_checksum, *(flag.alias(name) for name, flag in scan_flags.items())
        )

    high, low = (
        F.sum(shiftright(shiftleft("_checksum", bits), 32)) for bits in (0, 32)
    )
    content = struct(
        count_if("_counts").alias("rows"), high.alias("high"), low.alias("low")
    )
    aggs = (content.alias("content"), *(count_if(name).alias(name) for name in flags))
    return union_all(map(hash_column_batch, range(num_scans))).groupBy(*by).agg(*aggs)


def have_same_rows(dfs: Sequence[DataFrame], columns: Sequence[str]) -> bool:
    """Return whether the DataFrames contain the same multiset of rows, based on their ``content_checksums``."""
    return (
        len(set(union_all(content_checksums(df, [], columns) for df in dfs).collect()))
        <= 1
    )


def reconcile(
    full_df: DataFrame, parts: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the keys where the union of ``parts`` differs from ``full_df``, in either direction.

    This verifies that a union contains its sources or that a split lost no rows. All columns
    of ``full_df`` are compared, but only the keys and a checksum are shuffled.
    """
    union_df = union_all(
        part.selectExpr(*map(quoted, full_df.columns))
        for part in (full_df.limit(0), *parts)
    )
    expected, actual = (
        df.select(*keys, checksum(full_df.columns).alias("checksum"))
        for df in (full_df, union_df)
    )
    return multiset_differences(expected, {"parts": actual}, [*keys, "checksum"]).drop(
        "variant"
    )


def reconcile_load(
    staged: DataFrame, target: DataFrame, keys: Sequence[str], hash_col: str
) -> DataFrame:
    """Return the (key, content hash) pairs found in only one of ``staged`` and ``target``.

    Staged duplicates count once. A corrected record is reported for both sides, with ``key_on_both_sides`` true.
    """
    expected = staged.select(*keys, col(hash_col).alias("_expected")).distinct()
    actual = target.select(*keys, col(hash_col).alias("_actual"))
    in_both = col("_expected").isNotNull() & col("_actual").isNotNull()
    hash_by_error = create_map(
        lit("MISSING_FROM_MERGE"), "_expected", lit("UNEXPECTED_IN_MERGE"), "_actual"
    )
    return (
        expected.join(actual, list(keys), "full")
        .filter(~col("_expected").eqNullSafe(col("_actual")))
        .select(
            *keys,
            in_both.alias("key_on_both_sides"),
            explode(hash_by_error).alias("reconciliation_error", hash_col),
        )
        .filter(col(hash_col).isNotNull())
        .select("reconciliation_error", *keys, hash_col, "key_on_both_sides")
    )
