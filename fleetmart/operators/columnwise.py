"""Apply the same operation to each column of a very wide table.

Columns are processed in small chunks, each in its own branch of a union. Parquet is columnar, so the
branches together read each column once, and each stays narrow enough for whole-stage code
generation, which Spark disables above 100 fields.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lit

from fleetmart.functions.sql_text import sql_literal, quoted
from fleetmart.operators.sets import union_all

# Output column -> SQL expression; each mapping defines one output row.
Fields = Mapping[str, str]

# Number of Arrow batches combined in each partial aggregation.
_BATCHES_PER_AGGREGATION = 4


def variable_label(column: str) -> str:
    """Return the uppercased column name as a SQL literal, for use as a report label."""
    return sql_literal(column.upper())


def stack(
    df: DataFrame, id_cols: Sequence[str], specs: Sequence[Fields], per_scan: int = 16
) -> DataFrame:
    """Expand each input row into one output row per field mapping in ``specs``."""
    return union_all(
        df.selectExpr(*map(quoted, id_cols), f"inline({_struct_array_sql(chunk)})")
        for chunk in split_evenly(specs, per_scan)
    )


def aggregate_each(
    df: DataFrame, group_cols: Sequence[str], specs: Sequence[Fields], per_scan: int
) -> DataFrame:
    """Return one row per group and field mapping in ``specs``. Fields must be aggregates or constants."""
    return union_all(
        df.groupBy(*group_cols)
        .agg(expr(_struct_array_sql(chunk)).alias("_items"))
        .select(*group_cols, inline("_items"))
        for chunk in split_evenly(specs, per_scan)
    )


def unpivot(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``value_cols`` into ``variable`` (the uppercased column name) and ``value``, keeping nulls."""
    return stack(
        df,
        id_cols,
        [
            {"variable": variable_label(name), "value": quoted(name)}
            for name in value_cols
        ],
    )


def partial_value_counts(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the non-null values and pre-aggregate them map-side, with partial counts in ``cells``.

    There is no shuffle, so a value can appear in many output rows. Downstream steps process one
    high-precision decimal in place of thousands of identical ones.
    """
    schema = (
        unpivot(df, id_cols, value_cols)
        .withColumn("cells", lit(0).cast("bigint"))
        .schema.toNullable()
    )
    value_type = schema["value"].dataType.simpleString()
    batches_per_chunk = _BATCHES_PER_AGGREGATION

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(chunk)
            for name in value_cols:
                non_null = table.select([*id_cols, name]).filter(table[name].is_valid())
                counts = non_null.group_by(
                    [*id_cols, name], use_threads=False
                ).aggregate([([], "count_all")])
                arrays = [
                    pa.repeat(name.upper(), len(counts)),
                    counts[name],
                    counts["count_all"],
                ]
                yield from pa.table(
                    [*(counts[key] for key in id_cols), *arrays], names=schema.names
                ).to_batches()

    cast_exprs = (
        f"CAST({quoted(name)} AS {value_type}) AS {quoted(name)}" for name in value_cols
    )
    return df.selectExpr(*map(quoted, id_cols), *cast_exprs).mapInArrow(
        aggregate_batches, schema
    )


def count_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    pairs: Mapping[int, tuple[str, str]],
    id_col: str,
) -> DataFrame:
    """Count the ``rows`` for each non-null (``a``, ``b``) combination, per group and column pair.

    ``id_col`` holds the pair's key in ``pairs``. Each pair is pre-aggregated map-side before Spark sums
    the partial counts.
    """
    specs = [
        {id_col: str(pair_id), "a": quoted(a), "b": quoted(b), "rows": "0L"}
        for pair_id, (a, b) in pairs.items()
    ]
    schema = stack(df, group_cols, specs).schema.toNullable()
    batches_per_chunk = _BATCHES_PER_AGGREGATION
    value_types = [schema[side].dataType.simpleString() for side in "ab"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            table = pa.Table.from_batches(chunk)
            for pair_id in pairs:
                a, b = f"_a{pair_id}", f"_b{pair_id}"
                non_null = table.select([*group_cols, a, b]).filter(
                    pc.and_(table[a].is_valid(), table[b].is_valid())
                )
                counts = non_null.group_by(
                    [*group_cols, a, b], use_threads=False
                ).aggregate([([], "count_all")])
                arrays = [
                    pa.repeat(pa.scalar(pair_id, pa.int32()), len(counts)),
                    counts[a],
                    counts[b],
                    counts["count_all"],
                ]
                yield from pa.table(
                    [*(counts[key] for key in group_cols), *arrays], names=schema.names
                ).to_batches()

    cast_exprs = (
        f"CAST({quoted(name)} AS {value_type}) AS `_{side}{pair_id}`"
        for pair_id, pair in pairs.items()
        for side, name, value_type in zip("ab", pair, value_types)
    )
    partial_counts_df = df.selectExpr(*map(quoted, group_cols), *cast_exprs).mapInArrow(
        aggregate_batches, schema
    )
    return partial_counts_df.groupBy(*group_cols, id_col, "a", "b").agg(
        F.sum("rows").alias("rows")
    )


def split_evenly(items: Sequence, max_size: int) -> list[Sequence]:
    """Distribute ``items`` round-robin into as few chunks of at most ``max_size`` as possible."""
    num_chunks = -(-len(items) // max_size)
    return [items[start::num_chunks] for start in range(num_chunks)]


def _struct_array_sql(specs: Sequence[Fields]) -> str:
    structs = (
        ", ".join(f"{sql_literal(name)}, {sql}" for name, sql in fields.items())
        for fields in specs
    )
    return "array(" + ", ".join(f"named_struct({struct})" for struct in structs) + ")"
