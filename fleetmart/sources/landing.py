"""Landing folders: shared storage for source files awaiting ingestion.

Spark's binary file source loads an entire file into one value, so it cannot handle yearly archives
of tens of gigabytes. Readers instead start from a file listing and open the files within tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.folders import Folder
from fleetmart.sources.relations import create_small_dataframe
from fleetmart.sources.task_files import create_file, locate, foreach_arrow_partition


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``uri`` of every file in a folder, including empty files."""
    uri = Folder(spark, folder).uri
    filesystem, path = locate(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    listing = [
        (entry.base_name, f"{uri}/{entry.base_name}")
        for entry in entries
        if entry.is_file
    ]
    return create_small_dataframe(spark, listing, "file_name string, uri string")


def land_files(blobs_df: DataFrame, folder: str) -> None:
    """Write one file per row from the executors, using ``file_name``, ``content`` and an optional ``subfolder``."""
    uri = Folder(blobs_df.sparkSession, folder).uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> None:
        for blob in (blob for batch in batches for blob in batch.to_pylist()):
            path_parts = [
                blob[column] for column in ("subfolder", "file_name") if column in blob
            ]
            if any(part in ("", ".", "..") or "/" in part for part in path_parts):
                raise ValueError(f"Not a plain file name: {'/'.join(path_parts)}")
            with create_file(uri, "/".join(path_parts)) as stream:
                stream.write(blob["content"])

    foreach_arrow_partition(blobs_df, write_partition)
