"""CSV readers and writers with quoting that lets arbitrary text round-trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.store import FileFormat

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}
_HEADER_CHECK_OPTIONS = {"enforceSchema": "false"}
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Reports distinguish null (an empty field) from the empty string (""). Spark only does so when
# nullValue is non-empty, so the reader uses a sentinel that never appears in a report.
CSV_REPORT_FORMAT = FileFormat(
    "csv",
    _WRITE_OPTIONS | _TIMESTAMP_FORMAT_OPTIONS,
    _READ_OPTIONS | _HEADER_CHECK_OPTIONS | {"nullValue": "\0null"},
)

STAGED_FILE_GLOB = "*.csv.gz"


def write_staged_csv(df: DataFrame, folder: str) -> None:
    """Write gzip CSV files with a header line into a new folder."""
    df.write.options(**_WRITE_OPTIONS, compression="gzip").csv(folder)


def read_staged_csv(
    spark: SparkSession, folder: str, schema: str, pattern: str = STAGED_FILE_GLOB
) -> DataFrame:
    """Read CSV files matching a glob. Empty fields are null; a header mismatch or malformed record fails the read."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, **_HEADER_CHECK_OPTIONS, pathGlobFilter=pattern)
        .csv(folder)
    )


def write_seed(df: DataFrame, folder: str) -> None:
    """Write a lookup table as quoted CSV with a header line into a new folder."""
    df.write.options(**_WRITE_OPTIONS, quoteAll="true").csv(folder)


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup CSV, matching columns by position. Only empty fields are null; ``N/A`` stays a string."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
