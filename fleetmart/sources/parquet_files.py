"""Read external Parquet files that may have schema drift or be corrupt.

Spark's built-in reader requires one schema for all files and fails the whole job on a bad file. Here
tasks read footers and row groups with Arrow, so each file is validated independently and large files
are still split across tasks. Columns of an unexpected type are passed as strings and parsed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, when

from fleetmart.functions.parsing import (
    parse_clock_time,
    parse_double,
    parse_whole_number,
)
from fleetmart.functions.sql_text import any_of
from fleetmart.session import get_shuffle_partitions
from fleetmart.sources.task_files import open_file, register_pickle_by_value

register_pickle_by_value(__name__)

_CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError)
_BATCH_ROWS = 32768
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
}
_STRING_PARSERS = {
    "bigint": parse_whole_number,
    "double": parse_double,
    "timestamp_ntz": parse_clock_time,
    "string": lambda text: text,
}
_FOOTER_SCHEMA = "struct<columns: array<struct<name: string, numeric: boolean>>, row_count: bigint, row_groups: int>"
_FOOTER_TYPE = pa.struct(
    {
        "columns": pa.list_(pa.struct({"name": pa.string(), "numeric": pa.bool_()})),
        "row_count": pa.int64(),
        "row_groups": pa.int32(),
    }
)


def read_footers(files_df: DataFrame) -> DataFrame:
    """Add ``readable``, lower-case ``columns``, ``row_count`` and ``row_groups`` to a file listing."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "footer",
                pa.array(map(_read_footer, batch["uri"].to_pylist()), _FOOTER_TYPE),
            )

    footers_df = files_df.mapInArrow(
        read_partition, f"{files_df.schema.toDDL()}, footer {_FOOTER_SCHEMA}"
    )
    return footers_df.select(
        *files_df.columns, col("footer").isNotNull().alias("readable"), "footer.*"
    )


def read_conformed(footers_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return rows from readable files, conformed to ``fields`` (name -> type), with ``file_name`` and ``problem``.

    Columns are matched by name, ignoring case and order. Missing columns are null and extra ones are not read.
    ``problem`` is BAD_VALUE when a value cannot be converted, and UNREADABLE on the single
    placeholder row emitted for a corrupt row group.
    """
    arrow_types = {name: _ARROW_TYPES[sql_type] for name, sql_type in fields.items()}

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        buffer, buffered_rows = [], 0
        for output_batch in (
            output_batch
            for split in splits
            for output_batch in _read_row_group(split, arrow_types)
        ):
            buffer.append(output_batch)
            buffered_rows += len(output_batch)
            if buffered_rows >= _BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    fields_ddl = ", ".join(
        f"{name} {sql_type}, {name}__text string" for name, sql_type in fields.items()
    )
    conformed_df = (
        footers_df.filter(col("row_groups") > 0)
        .select(
            "file_name",
            "uri",
            explode(sequence(lit(0), col("row_groups") - 1)).alias("row_group"),
        )
        .repartition(
            get_shuffle_partitions(footers_df.sparkSession), "uri", "row_group"
        )
        .mapInArrow(read_partition, f"file_name string, damaged boolean, {fields_ddl}")
        .withColumns(
            {
                name: coalesce(name, _STRING_PARSERS[sql_type](col(f"{name}__text")))
                for name, sql_type in fields.items()
            }
        )
    )
    has_parse_error = expr(
        any_of(f"{name}__text IS NOT NULL AND {name} IS NULL" for name in fields)
    )
    error_code = when(col("damaged"), "UNREADABLE").when(has_parse_error, "BAD_VALUE")
    return conformed_df.select("file_name", *fields, error_code.alias("problem"))


def _read_footer(uri: str) -> dict | None:
    with open_file(uri) as stream:
        try:
            file = pq.ParquetFile(stream)
            columns = [
                {"name": field.name.lower(), "numeric": _is_numeric(field.type)}
                for field in file.schema_arrow
            ]
            return {
                "columns": columns,
                "row_count": file.metadata.num_rows,
                "row_groups": file.num_row_groups,
            }
        except _CORRUPT_FILE_ERRORS:
            return None


def _is_numeric(data_type: pa.DataType) -> bool:
    return (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_decimal(data_type)
    )


def _read_row_group(
    split: dict, arrow_types: Mapping[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    with open_file(split["uri"]) as stream:
        try:
            file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
            source_names = {
                name.lower(): name
                for name in reversed(file.schema_arrow.names)
                if name.lower() in arrow_types
            }
            for batch in file.iter_batches(
                _BATCH_ROWS,
                [split["row_group"]],
                list(source_names.values()),
                use_threads=False,
            ):
                columns = {
                    name: batch[source_name]
                    for name, source_name in source_names.items()
                }
                yield _build_conformed_batch(
                    split["file_name"], columns, len(batch), arrow_types
                )
        except _CORRUPT_FILE_ERRORS:
            yield _build_conformed_batch(
                split["file_name"], {}, 1, arrow_types, damaged=True
            )


def _build_conformed_batch(
    file_name: str,
    columns: Mapping[str, pa.Array],
    num_rows: int,
    arrow_types: Mapping[str, pa.DataType],
    damaged: bool = False,
) -> pa.RecordBatch:
    """Build a batch with two columns per field: a typed value if it can be upcast, and a string fallback if not."""
    arrays = {
        "file_name": pa.repeat(file_name, num_rows),
        "damaged": pa.repeat(damaged, num_rows),
    }
    for name, target_type in arrow_types.items():
        typed_values = pa.nulls(num_rows, target_type)
        string_values = pa.nulls(num_rows, pa.string())
        if name in columns and _can_upcast(columns[name].type, target_type):
            typed_values = columns[name].cast(target_type, safe=False)
        elif name in columns:
            string_values = columns[name].cast(pa.string())
        arrays |= {name: typed_values, f"{name}__text": string_values}
    return pa.record_batch(arrays)


def _can_upcast(source_type: pa.DataType, target_type: pa.DataType) -> bool:
    if pa.types.is_timestamp(target_type):
        return pa.types.is_timestamp(source_type)
    if pa.types.is_floating(target_type):
        return pa.types.is_floating(source_type) or pa.types.is_integer(source_type)
    return (
        pa.types.is_signed_integer(source_type)
        if pa.types.is_integer(target_type)
        else source_type == target_type
    )
