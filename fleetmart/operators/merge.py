"""Null-safe joins and change detection for incremental loads and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join with null-safe equality, keeping the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have a null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no null-safe key match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def key_range_filter(batch: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a min/max predicate covering every key in the batch, or return None if the batch is empty.

    It is pushed down to the Parquet scan, so matching one day's load skips the row groups of other days.
    """
    row_count, *stats = batch.agg(
        count("*"), *(struct(F.min(key), F.max(key), count(key)) for key in keys)
    ).first()
    if not row_count:
        return None
    conditions = []
    for key, (min_value, max_value, non_null_count) in zip(keys, stats):
        in_range = col(key).between(lit(min_value), lit(max_value))
        conditions.append(
            in_range if non_null_count == row_count else in_range | col(key).isNull()
        )
    return reduce(and_, conditions)


def changed_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], hash_col: str
) -> DataFrame:
    """Return the batch rows to upsert: those with a new key or a changed content hash."""
    return anti_join(batch, target, [*keys, hash_col])


def merge_actions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], hash_col: str
) -> DataFrame:
    """Classify each key as INSERTED, UPDATED, UNCHANGED or NOT_STAGED by comparing content hashes."""
    stored = target.select(*keys, col(hash_col).alias("_stored"))
    staged = batch.select(*keys, col(hash_col).alias("_staged"))
    action = (
        when(col("_stored").isNull(), "INSERTED")
        .when(col("_staged").isNull(), "NOT_STAGED")
        .when(col("_stored") == col("_staged"), "UNCHANGED")
        .otherwise("UPDATED")
    )
    return stored.join(staged, list(keys), "full").select(*keys, action.alias("action"))


def incremental_rows(
    source: DataFrame, source_ts_col: str, target: DataFrame, target_ts_col: str
) -> DataFrame:
    """Return the source rows loaded strictly after the target's high watermark, or all rows if it has none.

    The watermark is collected first so that it is pushed down to the source scan as a literal.
    """
    watermark = target.agg(unix_micros(F.max(target_ts_col))).first()[0]
    return (
        source
        if watermark is None
        else source.filter(col(source_ts_col) > timestamp_micros(lit(watermark)))
    )
