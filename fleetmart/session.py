"""SparkSession configuration and concurrent execution of independent actions."""

from __future__ import annotations

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, these timestamps have statistics, so filters on load time can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let identical union branches share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}
# Wide tables generate a lot of code. For short runs, favor fast JIT compilation over deeper optimization.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=768m",
    "-XX:CICompilerCount=8",
    "-XX:MaxInlineLevel=4",
    "-XX:InlineSmallCode=700",
)
# Without its native library, Hadoop spawns chmod for every file and folder. VFORK avoids a helper process per spawn.
VFORK_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

# Reference counts for active ``unless_chosen`` overrides, per session and config key.
_CONF_OVERRIDE_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_CONF_OVERRIDE_CONDITION = threading.Condition()


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults to any unset config keys and return the session."""
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        # Local inputs are small but should still be split at every row group.
        defaults["spark.sql.files.openCostInBytes"] = "512k"
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Listing thousands of date partitions on local disk is faster than launching a listing job.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "10000"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def unless_chosen(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a SQL config value unless the session already sets it explicitly.

    Threads requesting the same value share the override until the last exits. Requests for other values block until then.
    """
    with _CONF_OVERRIDE_CONDITION:
        _CONF_OVERRIDE_CONDITION.wait_for(
            lambda: not _CONF_OVERRIDE_REF_COUNTS[spark, key]
            or spark.conf.get(key) == value
        )
        if (
            holds_override := _CONF_OVERRIDE_REF_COUNTS[spark, key]
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _CONF_OVERRIDE_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        if holds_override:
            with _CONF_OVERRIDE_CONDITION:
                _CONF_OVERRIDE_REF_COUNTS[spark, key] -= 1
                if not _CONF_OVERRIDE_REF_COUNTS[spark, key]:
                    del _CONF_OVERRIDE_REF_COUNTS[spark, key]
                    _CONF_OVERRIDE_CONDITION.notify_all()
                    spark.conf.unset(key)


def use_small_parquet_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily read Parquet in batches that fit in the CPU caches, even with hundreds of columns."""
    return unless_chosen(spark, "spark.sql.parquet.columnarReaderBatchSize", "256")


def build_session(
    app_name: str = "fleetmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one the application was submitted with."""
    base_settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**base_settings, **(settings or {})}
    )
    return apply_sql_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(
            [*_LOCAL_JVM_OPTIONS, VFORK_JVM_OPTION]
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return build_session(
        master=f"local[{cores}]", settings={**local_settings, **(settings or {})}
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage whose cost AQE cannot estimate from its input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    This overlaps one action's straggler tasks with the others' work. All actions finish before
    the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
