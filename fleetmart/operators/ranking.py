"""Compute ranks and group totals without shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, spark_partition_id

from fleetmart.operators.merge import null_safe_join
from fleetmart.sources.workspace import materialize

_TOP_N_BUCKETS = 256


def with_totals(
    rows: DataFrame, by: Sequence[str], few_groups: bool = False, **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row, or global aggregates if ``by`` is empty.

    An unbounded window would process each group in a single task. Set ``few_groups`` to broadcast the
    totals when the number of groups does not grow with the data, as with years or column names.
    The input is read twice, so materialize it first if it is expensive to compute.
    """
    summary = rows.groupBy(*by).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    if by:
        return null_safe_join(rows, broadcast(summary) if few_groups else summary, by)
    return rows.withColumns({name: summary.select(name).scalar() for name in totals})


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group under a total order, numbered from 1 in the ``rank`` column.

    Spark applies small limits before the shuffle automatically. For larger limits, each group is
    salted and first reduced to the top rows of each salt bucket.
    """
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = _top_n_by_window(
            rows, [*by, pmod(F.hash("*"), lit(_TOP_N_BUCKETS))], order_by, limit, rank
        ).drop(rank)
    return _top_n_by_window(rows, by, order_by, limit, rank)


def dedupe_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by keeping the first row per key, treating nulls as equal.

    Each task shuffles only one row per key, regardless of the number of duplicates.
    """
    return _top_n_by_window(rows, keys, order_by, 1, "_copy").drop("_copy")


def rank_all(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column], rank: str, size: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank`` and the group's row count as ``size``.

    The input is range-partitioned. Each rank is the row number within the partition plus the group's
    row count in preceding partitions. The partitions are materialized because their bounds are sampled
    and would differ if a lost task were recomputed.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .count()
        .select(
            *by,
            "_slice",
            (F.sum("count").over(group_window.orderBy("_slice")) - col("count")).alias(
                "_before"
            ),
            F.sum("count").over(group_window).alias(size),
        )
    )
    numbered = partitioned.withColumn(
        rank, F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(*order_by))
    )
    return (
        null_safe_join(numbered, offsets, [*by, "_slice"])
        .withColumn(rank, col(rank) + col("_before"))
        .drop("_slice", "_before")
    )


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add each column's cumulative sum (``<name>_so_far``) and group total (``<name>_in_all``).

    ``order_by`` must define a total order. As in ``rank_all``, sums are computed within materialized range partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    local_window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *by,
            "_slice",
            *(
                (F.sum(name).over(group_window.orderBy("_slice")) - col(name)).alias(
                    f"_{name}_before"
                )
                for name in columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_all")
                for name in columns
            ),
        )
    )
    local_sums = partitioned.withColumns(
        {f"{name}_so_far": F.sum(name).over(local_window) for name in columns}
    )
    return (
        null_safe_join(local_sums, offsets, [*by, "_slice"])
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + col(f"_{name}_before")
                for name in columns
            }
        )
        .drop("_slice", *(f"_{name}_before" for name in columns))
    )


def _top_n_by_window(
    rows: DataFrame,
    by: Sequence[Column | str],
    order_by: Sequence[Column],
    limit: int,
    rank: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(col(rank) <= limit)
