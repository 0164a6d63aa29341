"""Read ZIP archives of CSV files into DataFrames.

Tasks first list each archive's directory. The members are then range-partitioned by date, so a
large archive is read by many tasks. Each member is decompressed once and split into blocks at
record boundaries. Spark expressions split the blocks into records and fields and validate them;
only records containing quotes are parsed in Python. A compressed member is not splittable, so a
large one is decompressed by a single task and its blocks are shuffled to parallelize the rest.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmart.errors import ValidationError
from fleetmart.functions.dates import in_date_range
from fleetmart.functions.parsing import parse_compact_date
from fleetmart.operators.sets import union_all
from fleetmart.schemas.telemetry import Dataset
from fleetmart.session import get_shuffle_partitions
from fleetmart.sources.landing import list_files
from fleetmart.sources.task_files import open_file, register_pickle_by_value
from fleetmart.sources.workspace import materialize

register_pickle_by_value(__name__)

OK = "OK"
BAD_ARCHIVE = "BAD_ARCHIVE"
# In order of precedence: a member gets the first status that applies.
VALIDATION_STATUSES = (
    BAD_ARCHIVE,
    "UNDATED",
    "DUPLICATE",
    "BAD_ENCODING",
    "BAD_QUOTING",
    "BAD_HEADER",
    "FIELD_COUNT",
    "NO_ROWS",
    OK,
)
ARCHIVE_KEY_COLUMNS = ("dataset", "archive_name")
MEMBER_KEY_COLUMNS = (*ARCHIVE_KEY_COLUMNS, "member_path", "member_date")

# Members above this uncompressed size have their blocks repartitioned.
LARGE_MEMBER_BYTES = 128 << 20
BLOCK_CHARS = 1 << 20

_CSV_PATH_PATTERN = r"(?i)\.csv\z"
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|__MACOSX/)"
_MEMBER_DATE_PATTERN = r"(?i)(?:^|/)(\d{8})\.csv\z"
_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
# Placeholder for a carriage return that is not part of a line ending. Valid UTF-8 cannot decode to it.
_LONE_CR_PLACEHOLDER = "\udc0d"

_ZIP_DIRECTORY_TYPE = pa.list_(
    pa.struct({"member_path": pa.string(), "size": pa.int64()})
)
_CONTENTS_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "archive_name": pa.string(),
        "member_path": pa.string(),
        "member_date": pa.date32(),
        "record_number": pa.int64(),
        "lines": pa.string(),
        "fields": pa.list_(pa.string()),
        "verdict": pa.string(),
    }
)


def list_archives(
    spark: SparkSession, landing_dir: str, datasets: Sequence[Dataset]
) -> DataFrame:
    """List the files in ``<landing_dir>/<dataset>/`` with their dataset and whether its members are dated."""
    return union_all(
        list_files(spark, f"{landing_dir}/{dataset.name}").select(
            lit(dataset.name).alias("dataset"),
            lit(dataset.dated).alias("dated"),
            col("file_name").alias("archive_name"),
            "uri",
        )
        for dataset in datasets
    )


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per non-hidden CSV member, reading only the ZIP directories.

    ``verdict`` is set for failures detectable from the listing: BAD_ARCHIVE, UNDATED or DUPLICATE.
    """

    def read_directories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "entries",
                pa.array(
                    map(_read_zip_directory, batch["uri"].to_pylist()),
                    _ZIP_DIRECTORY_TYPE,
                ),
            )

    schema = f"{archives_df.schema.toDDL()}, entries array<struct<member_path: string, size: bigint>>"
    path = col("member_path")
    members_df = (
        archives_df.coalesce(archives_df.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(read_directories, schema)
        .select(
            *ARCHIVE_KEY_COLUMNS,
            "dated",
            "uri",
            posexplode("entries").alias("position", "entry"),
        )
        .select("*", "entry.*")
        .where(
            path.isNull()
            | (path.rlike(_CSV_PATH_PATTERN) & ~path.rlike(_HIDDEN_PATH_PATTERN))
        )
        .withColumn(
            "member_date",
            when(
                col("dated"),
                parse_compact_date(regexp_extract(path, _MEMBER_DATE_PATTERN, 1)),
            ),
        )
    )
    status = (
        when(path.isNull(), BAD_ARCHIVE)
        .when(col("dated") & col("member_date").isNull(), "UNDATED")
        .when(
            count("*").over(Window.partitionBy(*ARCHIVE_KEY_COLUMNS, "member_date"))
            > 1,
            "DUPLICATE",
        )
    )
    return members_df.select(
        *MEMBER_KEY_COLUMNS, "uri", "position", "size", status.alias("verdict")
    )


def select_backfill(
    members_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter members to an inclusive date range. Undated members are always kept."""
    if start and end and start > end:
        raise ValidationError(f"The range starts on {start}, after its end on {end}")
    return members_df.where(
        col("member_date").isNull() | in_date_range("member_date", start, end)
    )


def read_archive_csv(
    members_df: DataFrame,
    datasets: Sequence[Dataset],
    large_member: int = LARGE_MEMBER_BYTES,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Read and validate the members in a single pass.

    Each valid data record produces a row with its ``fields`` and ``record_number`` (the header is 1).
    Each invalid record produces a row with a ``verdict``. Each member also ends with a ``verdict`` row
    carrying its last record number. The caller must discard the remaining records of an invalid member.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members_by_uri = groupby(
            (member for batch in batches for member in batch.to_pylist()),
            itemgetter("uri"),
        )
        buffer, buffered_chars = [], 0
        for row in (
            row
            for uri, members in members_by_uri
            for row in _read_archive_contents(uri, members, block_chars)
        ):
            buffer.append(row)
            buffered_chars += 1 + len(
                row.get("lines") or ",".join(row.get("fields") or ())
            )
            if buffered_chars >= block_chars:
                yield pa.RecordBatch.from_pylist(buffer, _CONTENTS_SCHEMA)
                buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _CONTENTS_SCHEMA)

    def decompress_members(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionByRange(
            num_partitions, "member_date", "uri", "position"
        )
        return partitioned_df.sortWithinPartitions("uri", "position").mapInArrow(
            read_partition, from_arrow_schema(_CONTENTS_SCHEMA)
        )

    members_df, num_partitions = materialize(members_df), get_shuffle_partitions(
        members_df.sparkSession
    )
    is_large = coalesce("size", lit(0)) > large_member
    blocks_df = decompress_members(members_df.where(~is_large))
    if not members_df.where(is_large).isEmpty():
        blocks_df = blocks_df.union(
            decompress_members(members_df.where(is_large)).repartition(
                num_partitions, *MEMBER_KEY_COLUMNS, "record_number"
            )
        )

    records_df = blocks_df.select(
        "*", posexplode_outer(split("lines", "\n")).alias("place", "line")
    ).select(
        *MEMBER_KEY_COLUMNS,
        (col("record_number") + coalesce("place", lit(0))).alias("record_number"),
        coalesce("fields", split("line", ",")).alias("fields"),
        "verdict",
    )
    return records_df.withColumn(
        "verdict", coalesce("verdict", *map(_record_validation_status, datasets))
    )


def check_csv_contract(contents_df: DataFrame) -> DataFrame:
    """Return each member's most severe validation status, with ``row_count`` for members that are OK.

    An archive with an unreadable directory or member produces a single BAD_ARCHIVE row.
    """
    severity_rank = array_position(lit(list(VALIDATION_STATUSES)), col("verdict"))
    member_status_df = contents_df.groupBy(*MEMBER_KEY_COLUMNS).agg(
        element_at(
            lit(list(VALIDATION_STATUSES)), F.min(severity_rank).cast("int")
        ).alias("verdict"),
        F.max("record_number").alias("records"),
    )
    is_readable = ~bool_or(col("verdict") == BAD_ARCHIVE).over(
        Window.partitionBy(*ARCHIVE_KEY_COLUMNS)
    )
    return (
        member_status_df.withColumn("readable", is_readable)
        .select(
            *ARCHIVE_KEY_COLUMNS,
            when(col("readable"), col("member_path"))
            .otherwise("")
            .alias("member_path"),
            when(col("readable"), col("member_date")).alias("member_date"),
            when(col("readable"), col("verdict"))
            .otherwise(BAD_ARCHIVE)
            .alias("verdict"),
            when(col("readable") & (col("verdict") == OK), col("records") - 1).alias(
                "row_count"
            ),
        )
        .distinct()
    )


def _record_validation_status(dataset: Dataset) -> Column:
    """Build the validation status expression for the dataset's records; null for a valid data record."""
    expected_header = split(lit(",".join(dataset.header)), ",")
    status = when(
        col("record_number") == 1,
        when(col("fields") == expected_header, OK).otherwise("BAD_HEADER"),
    ).when(size("fields") != len(dataset.header), "FIELD_COUNT")
    return when(col("dataset") == dataset.name, status)


def _read_zip_directory(uri: str) -> list[tuple]:
    """Return each entry's path and uncompressed size, or ``[(None, None)]`` if the ZIP is unreadable."""
    with open_file(uri) as stream:
        try:
            return [
                (entry.filename, entry.file_size)
                for entry in zipfile.ZipFile(stream).infolist()
            ]
        except _CORRUPT_ZIP_ERRORS:
            return [(None, None)]


def _read_archive_contents(
    uri: str, members: Iterable[dict], block_chars: int
) -> Iterator[dict]:
    with open_file(uri) as stream:
        archive = None
        for member in members:
            member_key = {column: member[column] for column in MEMBER_KEY_COLUMNS}
            if member["verdict"]:
                yield member_key | {"verdict": member["verdict"]}
                continue
            try:
                archive = archive or zipfile.ZipFile(stream)
                with archive.open(
                    archive.infolist()[member["position"]]
                ) as member_stream:
                    text_stream = io.TextIOWrapper(
                        io.BufferedReader(member_stream, 1 << 20),
                        encoding="utf-8-sig",
                        newline="\n",
                    )
                    yield from (
                        member_key | chunk
                        for chunk in _parse_member(text_stream, block_chars)
                    )
            except _CORRUPT_ZIP_ERRORS:
                yield member_key | {"verdict": BAD_ARCHIVE}


def _parse_member(text_stream: io.TextIOWrapper, block_chars: int) -> Iterator[dict]:
    """Yield chunks of unquoted ``lines`` and the ``fields`` of quoted records, then a final ``verdict``."""
    record_count = 0
    try:
        while block := text_stream.read(block_chars) + text_stream.readline():
            for chunk in _parse_block(block, text_stream):
                yield chunk | {"record_number": record_count + 1}
                record_count += 1 + chunk.get("lines", "").count("\n")
        yield {
            "record_number": record_count,
            "verdict": {0: "BAD_HEADER", 1: "NO_ROWS"}.get(record_count, OK),
        }
    except UnicodeDecodeError:
        yield {"verdict": "BAD_ENCODING"}


def _parse_block(block: str, remaining_lines: Iterator[str]) -> Iterator[dict]:
    """Split a block of complete lines into chunks. A quoted record may continue into ``remaining_lines``."""
    position, lines = 0, None
    while position < len(block):
        quote_index = block.find('"', position)
        end = (
            len(block)
            if quote_index < 0
            else max(block.rfind("\n", position, quote_index) + 1, position)
        )
        if end > position:
            yield {
                "lines": block[position:end].replace("\r\n", "\n").removesuffix("\n")
            }
        if quote_index >= 0:
            lines = lines or io.StringIO(block, newline="\n")
            lines.seek(end)
            fields = _parse_quoted_record(chain(lines, remaining_lines))
            yield {"fields": fields} if fields else {"verdict": "BAD_QUOTING"}
            end = lines.tell()
        position = end


def _parse_quoted_record(lines: Iterator[str]) -> list[str] | None:
    """Return the fields of the next record, which may span lines, or None if its quoting is malformed.

    Only LF and CRLF end a record, so a lone CR is masked before it reaches the csv module.
    """

    def mask_lone_cr(line: str) -> str:
        text = line.removesuffix("\r\n")
        return text.replace("\r", _LONE_CR_PLACEHOLDER) + line[len(text) :]

    csv.field_size_limit(sys.maxsize)
    try:
        return [
            field.replace(_LONE_CR_PLACEHOLDER, "\r")
            for field in next(csv.reader(map(mask_lone_cr, lines), strict=True))
        ]
    except csv.Error:
        return None
