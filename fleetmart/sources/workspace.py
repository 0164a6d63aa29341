"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fleetmart.session import is_local
from fleetmart.sources.folders import OwnedFolder

_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_JOB_DIRS: ContextVar[set[OwnedFolder]] = ContextVar("made_by_job")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmart-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return OwnedFolder(spark, get_checkpoint_dir(spark), purpose).uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet in the checkpoint directory and return a DataFrame over the files.

    Besides truncating lineage, this gives Spark accurate size statistics: as the lookup side of a
    join, the result is broadcast only if it is below the broadcast threshold. Otherwise both sides
    are reshuffled, which is the plan shape that AQE needs to split skewed keys.
    """
    spark = rows.sparkSession
    folder = OwnedFolder(spark, get_checkpoint_dir(spark), "intermediate")
    _JOB_DIRS.get(set()).add(folder)
    rows.write.parquet(folder.uri, compression="zstd")
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _MATERIALIZED_DIRS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_DIRS.pop(df, None):
            folder.remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows and delete the files on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


@contextmanager
def releasing_intermediates() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release every DataFrame materialized in the block, except those passed to the yielded function."""
    scope_dirs = set()
    parent_scope_dirs = _JOB_DIRS.get(set())

    def retain(df: DataFrame) -> DataFrame:
        scope_dirs.discard(_MATERIALIZED_DIRS[df])
        parent_scope_dirs.add(_MATERIALIZED_DIRS[df])
        return df

    token = _JOB_DIRS.set(scope_dirs)
    try:
        yield retain
    finally:
        _JOB_DIRS.reset(token)
        for folder in scope_dirs:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows and unpersist them on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
