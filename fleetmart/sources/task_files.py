"""Read and write files on shared storage from Spark tasks, using Arrow file systems."""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def foreach_arrow_partition(
    rows: DataFrame, func: Callable[[Iterable[pa.RecordBatch]], None]
) -> None:
    """Apply ``func`` to each partition's Arrow batches, like ``foreachPartition``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        return iter(())

    rows.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not percent-encoded, to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, f"{base_path.rstrip('/')}/{path}"


@contextmanager
def open_file(uri: str) -> Iterator[io.RawIOBase]:
    """Open a file for random access.

    Parsers report storage outages the same way as corrupt files. Storage errors are therefore
    re-raised on exit, even if the block handled them, so that Spark retries the task.
    """
    filesystem, path = locate(uri)
    with filesystem.open_input_file(path) as file:
        stream = _ErrorTrackingFile(file)
        try:
            yield stream
        finally:
            if stream.failure:
                raise stream.failure


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried tasks never publish partial output."""
    filesystem, root = locate(folder)
    temp_path = f"{root}/_drafts/{uuid4().hex}"
    target_path = f"{root}/{name}"
    for path in (temp_path, target_path):
        filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


class _ErrorTrackingFile(io.RawIOBase):
    """A file wrapper that records read errors. Out-of-bounds offsets from corrupt files never reach storage."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0
        self.failure: Exception | None = None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("The position lies before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining_bytes = max(self._size - self._position, 0)
        size = remaining_bytes if size < 0 else min(size, remaining_bytes)
        try:
            data = self._file.read_at(size, self._position) if size else b""
            if len(data) != size:
                raise OSError(f"The storage returned {len(data)} of {size} bytes")
        except Exception as error:
            self.failure = error
            raise
        self._position += size
        return data
