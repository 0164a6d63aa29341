"""Detect reused IDs, duplicate keys and duplicate rows.

Each operator is a chain of aggregations, so hot keys are partially aggregated before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    xxhash64,
)

from fleetmart.functions.records import fingerprint
from fleetmart.operators.checks import check_unique
from fleetmart.operators.ranking import with_totals
from fleetmart.sources.workspace import materialize

# Maximum number of 8-byte key hashes to broadcast to the executors.
BROADCAST_HASHES = 4_000_000


def summarize_key_reuse(
    df: DataFrame, group_cols: Sequence[str], key: str, attribute: str
) -> DataFrame:
    """Count distinct ``keys``, ``reused_keys`` with multiple attribute values, and the ``most_values`` of any key."""
    counts_df = (
        df.select(*group_cols, key, attribute)
        .distinct()
        .groupBy(*group_cols, key)
        .agg(count(attribute).alias("values"))
    )
    return counts_df.groupBy(*group_cols).agg(
        count("*").alias("keys"),
        count_if(col("values") > 1).alias("reused_keys"),
        F.max("values").alias("most_values"),
    )


def find_key_conflicts(
    df: DataFrame, period_col: str, key: str, attribute: str, date_col: str
) -> DataFrame:
    """Return keys with multiple attribute values, within each period and across all periods (``scope`` ALL)."""
    observed_df = df.groupBy(period_col, key, attribute).agg(
        count("*").alias("rows"),
        F.min(date_col).alias("first"),
        F.max(date_col).alias("last"),
    )
    scoped_df = observed_df.withColumn(
        "scope", explode(array(col(period_col).cast("string"), lit("ALL")))
    )
    key_stats_df = scoped_df.groupBy("scope", key).agg(
        sort_array(collect_set(attribute)).alias("values"),
        F.sum("rows").alias("record_count"),
        F.min("first").alias("first_observation"),
        F.max("last").alias("last_observation"),
        size(collect_set(period_col)).cast("bigint").alias("period_count"),
        F.min(period_col).alias("first_period"),
        F.max(period_col).alias("last_period"),
    )
    conflicts_df = materialize(key_stats_df.filter(size("values") > 1))
    return with_totals(
        conflicts_df, ["scope"], few_groups=True, conflict_count=count("*")
    )


def find_duplicate_keys(
    df: DataFrame, group_cols: Sequence[str], keys: Sequence[str], source_col: str
) -> DataFrame:
    """Return duplicate keys and a summary of their sources, treating nulls as equal.

    ``group_cols`` are the period columns.
    """
    key_stats_df = (
        df.groupBy(*group_cols, *keys, source_col)
        .count()
        .groupBy(*group_cols, *keys)
        .agg(
            F.sum("count").alias("row_count"),
            count(source_col).alias(f"{source_col}_count"),
            F.min(source_col).alias(f"first_{source_col}"),
            F.max(source_col).alias(f"last_{source_col}"),
        )
    )
    duplicates_df = materialize(key_stats_df.filter(col("row_count") > 1))
    return with_totals(
        duplicates_df, group_cols, few_groups=True, duplicate_group_count=count("*")
    )


def find_duplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    max_broadcast_hashes: int = BROADCAST_HASHES,
) -> DataFrame:
    """Return a ``fingerprint`` and ``row_count`` for each group of rows with identical keys and payload.

    Nulls are treated as equal. The payload is never shuffled, only its digest. If the duplicate key
    hashes are few enough to broadcast, only matching rows are fingerprinted; otherwise all rows are,
    with the same result.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
    duplicate_hashes_df = materialize(
        check_unique(hashed_df, ["_key_hash"]).select("_key_hash")
    )
    if duplicate_hashes_df.count() <= max_broadcast_hashes:
        hashed_df = hashed_df.join(
            broadcast(duplicate_hashes_df), "_key_hash", "left_semi"
        )
    return check_unique(
        hashed_df.withColumn("fingerprint", fingerprint([*keys, *payload])),
        [*keys, "fingerprint"],
    )


def summarize_duplicates(
    duplicates_df: DataFrame, group_cols: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Compute duplicate group count, total rows, excess rows and largest group size, aliased as ``output_cols``."""
    metrics = [
        count("*"),
        F.sum("row_count"),
        F.sum("row_count") - count("*"),
        F.max("row_count"),
    ]
    return duplicates_df.groupBy(*group_cols).agg(
        *(
            coalesce(metric, lit(0)).alias(name)
            for metric, name in zip(metrics, output_cols, strict=True)
        )
    )
