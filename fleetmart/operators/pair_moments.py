"""Pairwise covariance, correlation and linear regression for many columns, computed from exact sums.

Each task matrix-multiplies the limbs and null masks of its batches and emits the partial sums as
arbitrary-precision integers. Nothing is rounded until the final division, so counters near 2 ** 48
lose no precision, and zero variance over a pair's rows is detected exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmart.functions.sql_text import quoted
from fleetmart.operators.decimal_limbs import decimal_to_limbs
from fleetmart.schemas.telemetry import MEASURE_TYPE
from fleetmart.sources.task_files import register_pickle_by_value

register_pickle_by_value(__name__)

_DECIMAL_SCALE_FACTOR = 10**6
# At this limb width, sums of limb products are exact in float64 for up to this many rows.
_LIMB_BITS, _EXACT_ROWS = 16, 1 << 16
_PAIRS_PER_ROW = 128
_SUMS_SCHEMA = "pair int, sums array<string>"
_FIT_SCHEMA = "pair int, paired_rows bigint, covariance double, correlation double, slope double, intercept double"


def pairwise_stats(
    df: DataFrame,
    by: Sequence[str],
    pairs: Sequence[tuple[str, str]],
    correlation_tolerance: float = 0,
    weight: str | None = None,
) -> DataFrame:
    """Compute sample covariance, correlation and the regression of b on a per group and (a, b) in ``pairs``.

    ``pair`` is the index into ``pairs``. Each pair uses the rows where both columns are non-null,
    with values cast to six decimal places. Statistics that are undefined for a constant column are null.
    ``direction`` is NO_LINEAR_RELATIONSHIP for a correlation within ``correlation_tolerance`` of zero.
    Each task keeps the sums of all groups in its partition in memory.
    ``weight`` optionally names a column of positive integer frequency weights.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    a_indices, b_indices = (
        np.array([columns.index(name) for name in side]) for side in zip(*pairs)
    )
    group_fields = df.select(*by).schema.toNullable().fields
    sums_schema, fit_schema = (
        StructType(group_fields + StructType.fromDDL(ddl).fields)
        for ddl in (_SUMS_SCHEMA, _FIT_SCHEMA)
    )
    sums_arrow_schema = to_arrow_schema(sums_schema)
    fit_arrow_schema = to_arrow_schema(fit_schema)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for key, group_batch in _iter_groups(batch, by):
                for multiplier, subset in (
                    _split_by_weight_bits(group_batch, weight)
                    if weight
                    else [(1, group_batch)]
                ):
                    totals[key] += multiplier * _pair_sums(
                        subset.select(columns), a_indices, b_indices
                    )
        for key, sums in totals.items():
            starts = range(0, len(sums), _PAIRS_PER_ROW)
            records = [
                (*key, start, [*map(str, sums[start : start + _PAIRS_PER_ROW].flat)])
                for start in starts
            ]
            yield pa.record_batch(list(zip(*records)), schema=sums_arrow_schema)

    def merge_and_fit(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        *group_key, start = (value.as_py() for value in key)
        sums = sum(
            np.array([*map(int, encoded)], object)
            for batch in batches
            for encoded in batch["sums"].to_pylist()
        )
        fits = [
            (*group_key, pair, *_fit_linear_regression(*moments))
            for pair, moments in enumerate(sums.reshape(-1, 6), start)
        ]
        yield pa.record_batch(list(zip(*fits)), schema=fit_arrow_schema)

    decimal_casts = (
        f"CAST({quoted(name)} AS {MEASURE_TYPE}) AS {quoted(name)}" for name in columns
    )
    values = df.selectExpr(*by, *decimal_casts, *([quoted(weight)] if weight else []))
    direction = (
        when(col("correlation") > correlation_tolerance, "INCREASE_TOGETHER")
        .when(col("correlation") < -correlation_tolerance, "MOVE_OPPOSITELY")
        .otherwise("NO_LINEAR_RELATIONSHIP")
    )
    fits = (
        values.mapInArrow(compute_partial_sums, sums_schema)
        .groupBy(*by, "pair")
        .applyInArrow(merge_and_fit, fit_schema)
    )
    return fits.withColumn("direction", direction)


def _iter_groups(
    batch: pa.RecordBatch, by: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for start in range(0, len(batch), _EXACT_ROWS):
        chunk = batch.slice(start, _EXACT_ROWS)
        if not by:
            yield (), chunk
            continue
        indexed = pa.table(
            chunk.select(by).append_column("_row", pa.array(np.arange(len(chunk))))
        )
        groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
        for key, row_indices in zip(groups.select(by).to_pylist(), groups["_row_list"]):
            yield tuple(key.values()), (
                chunk if len(groups) == 1 else chunk.take(row_indices.values)
            )


def _split_by_weight_bits(
    batch: pa.RecordBatch, weight: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each power of two with the rows whose weight has that bit set.

    Multiplying the limbs by the weights directly would introduce rounding error.
    """
    weights = batch[weight].to_numpy()
    for bit in range(int(weights.max()).bit_length()):
        if len(row_indices := np.flatnonzero(weights >> bit & 1)):
            yield 1 << bit, batch.take(row_indices)


def _pair_sums(batch: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each column pair's row count and sums of a, b, a*a, b*b and a*b, over rows where both are non-null."""
    validity, limbs = zip(
        *(decimal_to_limbs(column, _LIMB_BITS) for column in batch.columns)
    )
    masks = [mask[None] for mask in validity]
    counts = _inner_products(masks, masks)
    totals = _inner_products(limbs, masks)
    squares = _inner_products([*map(_square_limbs, limbs)], masks)
    products = _inner_products(limbs, limbs)
    return np.column_stack(
        [
            counts[a, b],
            totals[a, b],
            totals[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
    )


def _square_limbs(limbs: np.ndarray) -> np.ndarray:
    squares = np.zeros((2 * len(limbs) - 1, limbs.shape[1]), np.int64)
    for offset, limb in enumerate(limbs):
        squares[offset : offset + len(limbs)] += limb * limbs
    return squares


def _inner_products(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the inner product of every left and right limb-encoded column, as a matrix of Python integers."""
    sums = (
        (np.vstack(left, dtype=float) @ np.vstack(right, dtype=float).T)
        .astype(np.int64)
        .astype(object)
    )
    for operand in (left, right):
        offsets = np.concatenate([np.arange(len(limbs)) for limbs in operand])
        sums = np.add.reduceat(
            sums << (_LIMB_BITS * offsets[:, None]).astype(object),
            np.flatnonzero(offsets == 0),
        ).T
    return sums


def _fit_linear_regression(
    n: int, sum_a: int, sum_b: int, sum_aa: int, sum_bb: int, sum_ab: int
) -> tuple:
    scaled_var_a = n * sum_aa - sum_a * sum_a
    scaled_var_b = n * sum_bb - sum_b * sum_b
    scaled_cov = n * sum_ab - sum_a * sum_b
    return (
        n,
        scaled_cov / (n * (n - 1) * _DECIMAL_SCALE_FACTOR**2) if n > 1 else None,
        (
            math.copysign(
                math.sqrt(scaled_cov**2 / (scaled_var_a * scaled_var_b)), scaled_cov
            )
            if scaled_var_a and scaled_var_b
            else None
        ),
        scaled_cov / scaled_var_a if scaled_var_a else None,
        (
            (sum_b * scaled_var_a - sum_a * scaled_cov)
            / (n * scaled_var_a * _DECIMAL_SCALE_FACTOR)
            if scaled_var_a
            else None
        ),
    )
