"""Helpers for running vectorized code in Spark tasks on size-limited slices of rows."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmart.sources.folders import Folder
from fleetmart.sources.workspace import materialize, new_work_dir

SLICE_BYTES = 2 << 20
_PACKAGE = Path(__file__).resolve().parent.parent
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for path in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    path.relative_to(_PACKAGE.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, new_work_dir(spark, "code"))
        filename = f"{_PACKAGE.name}-tasks.zip"
        folder.create_bytes(filename, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{filename}")
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and immediately clean up its shuffle files, which the stored table no longer needs."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP) == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, "false")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def with_computed_columns(
    df: DataFrame,
    text_col: Column,
    schema_ddl: str,
    func: Callable[[pa.StringArray], Sequence],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to slices of ``text_col``, treating nulls as empty."""
    _configure_text_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            batch = pc.fill_null(batch, "").cast(pa.string())
            for start, end in split_by_size(
                pc.binary_length(batch).to_numpy(), SLICE_BYTES
            ):
                yield pa.record_batch(
                    list(func(batch[start:end])), schema=schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    udf = arrow_udf(process_batches, StructType.fromDDL(schema_ddl))
    result_col = unused_column_name(df)
    result_df = df.withColumn(result_col, udf(text_col.cast("string")))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_slices(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[pa.RecordBatch], Iterator[Sequence]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes`` using ``mapInArrow``. ``func`` must yield lists of columns."""
    _configure_text_session(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(
                1, batch.num_rows * slice_bytes // max(1, batch.nbytes)
            )
            for start in range(0, batch.num_rows, rows_per_slice):
                for columns in func(batch.slice(start, rows_per_slice)):
                    yield pa.record_batch(list(columns), schema=schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema_ddl)


def split_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split a sequence into index ranges whose total size exceeds ``limit`` by at most one item's size."""
    group_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return list(
        pairwise([*np.flatnonzero(np.diff(group_ids, prepend=-1)).tolist(), len(sizes)])
    )


def _configure_text_session(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size, unless the session already sets a limit.

    Several copies of each batch of full documents are held off-heap. Spark reads this limit at
    execution time, and it cannot be set per query plan. It does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(4 * SLICE_BYTES))
