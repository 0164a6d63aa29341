"""Settings of Spark's file writer for tables that are very wide or laid out by date."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext

from pyspark.sql import SparkSession

from fleetmart.session import use_small_parquet_batches, unless_chosen
from fleetmart.sources.relations import is_long_decimal

_STATISTICS_ENABLED_KEY = "parquet.column.statistics.enabled"
_WIDE_COLUMN_THRESHOLD = 400
# Dictionary-encoding hundreds of columns row by row thrashes the CPU caches. Zstandard removes the same redundancy.
_WIDE_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}
# A very wide table is about 40 times larger in memory than on disk, and each task sorts its entire input split.
_WIDE_SPLIT_SIZE = "32m"
_MAX_OPEN_FILES = 64
# Each open file buffers a row group in memory, plus a page and a dictionary per column.
_DATE_LAYOUT_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(32 << 10),
    "parquet.dictionary.page.size": str(256 << 10),
    "parquet.size.statistics.enabled": "false",
    # Hexadecimal keys make up much of these tables. Snappy does not compress them; Zstandard halves their size.
    "compression": "zstd",
}


def parquet_options(columns: Mapping[str, str], dated: bool = False) -> dict[str, str]:
    """The writer options for a table of these columns (name -> type), which may be laid out by date.

    Readers skip files by keys and dates. The range of a long decimal, or of each of hundreds of numbers, would cost
    two comparisons per value and is not recorded.
    """
    long_decimal_columns = [
        name for name, sql_type in columns.items() if is_long_decimal(sql_type)
    ]
    if len(columns) > _WIDE_COLUMN_THRESHOLD:
        numeric_columns = [
            name
            for name, sql_type in columns.items()
            if sql_type in ("int", "bigint", "double")
        ]
        return _WIDE_PARQUET_OPTIONS | _disable_statistics_options(
            [*long_decimal_columns, *numeric_columns]
        )
    return (
        _DATE_LAYOUT_PARQUET_OPTIONS | _disable_statistics_options(long_decimal_columns)
        if dated
        else {}
    )


@contextmanager
def file_per_folder(spark: SparkSession, columns: int) -> Iterator[None]:
    """Enable concurrent output writers, so tasks keep a file open per partition instead of sorting by partition.

    Sorting rows takes tens of times their on-disk size. Spark still sorts partitions beyond the open file limit.
    Very wide tables are also sorted, with smaller input splits, because their open files would exhaust the heap.
    """
    is_wide = columns > _WIDE_COLUMN_THRESHOLD
    with (
        unless_chosen(
            spark,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(0 if is_wide else _MAX_OPEN_FILES),
        ),
        (
            unless_chosen(spark, "spark.sql.files.maxPartitionBytes", _WIDE_SPLIT_SIZE)
            if is_wide
            else nullcontext()
        ),
        use_small_parquet_batches(spark) if is_wide else nullcontext(),
    ):
        yield


def _disable_statistics_options(column_names: list[str]) -> dict[str, str]:
    return {f"{_STATISTICS_ENABLED_KEY}#{name}": "false" for name in column_names}
