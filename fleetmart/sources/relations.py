"""Helpers for reading input tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmart.errors import ValidationError
from fleetmart.functions.sql_text import quoted


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_long_decimal(sql_type: str) -> bool:
    """Return whether a type is a decimal wider than 64 bits, which Parquet stores as bytes."""
    match = re.fullmatch(r"decimal\((\d+),\d+\)", sql_type)
    return bool(match) and int(match[1]) > 18


def get_undecoded_types(column_types: Mapping[str, str]) -> dict[str, str]:
    """Return the column types with long decimals mapped to binary, so a Parquet scan skips decoding them.

    Spark allocates several objects per long decimal value, even for a null check or a hash.
    """
    return {
        name: "binary" if is_long_decimal(sql_type) else sql_type
        for name, sql_type in column_types.items()
    }


def read_undecoded(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, leaving long decimals as binary (see ``get_undecoded_types``)."""
    column_types = get_undecoded_types(dict(read_table(spark, data_dir, name).dtypes))
    schema = ", ".join(
        f"{quoted(column)} {sql_type}" for column, sql_type in column_types.items()
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_relation(
    spark: SparkSession, table: str | None = None, query: str | None = None
) -> DataFrame:
    """Return a lazily evaluated DataFrame for a catalog table, view or SELECT query."""
    if (table is None) == (query is None):
        raise ValidationError("Give either a table or a query.")
    return spark.table(table) if query is None else spark.sql(query)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model terms. Using Arrow instead of a list avoids Python tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def repartition_small_scan(
    df: DataFrame, partition_columns: Sequence[Column | str]
) -> DataFrame:
    """Repartition a file scan by an evenly distributed key if it has too few partitions for the cluster.

    Use before expensive per-row work. Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *partition_columns)
    )
