"""A read-only map from strings to flags that executors can search without loading it into memory.

Keys are stored with their 64-bit xxhash digests in Arrow files, sorted by digest. Tasks memory-map
the files, so all workers on a machine share one copy of the pages they access.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64
from xxhash import xxh64_intdigest

from fleetmart.errors import ValidationError
from fleetmart.llm.tasks import ship_package
from fleetmart.sources.task_files import create_file
from fleetmart.sources.workspace import new_work_dir

NOT_FOUND = -1
_SPARK_SEED = 42
_ENTRY_BYTES = 13


@dataclass(frozen=True)
class DigestArray:
    """An index of segment files in digest order, with the first digest of each segment."""

    files: tuple[str, ...]
    first_digests: tuple[int, ...]

    @classmethod
    def build(
        cls, entries: DataFrame, max_bytes: int = 8 << 30, segment_bytes: int = 32 << 20
    ) -> DigestArray:
        """Sort rows with a unique ``key`` and a boolean ``flag`` into files and distribute them to the executors.

        Every executor fetches the array from the shared directory, so arrays larger than ``max_bytes`` are rejected.
        """
        spark = entries.sparkSession
        size = entries.agg(F.sum(octet_length("key") + _ENTRY_BYTES)).first()[0] or 0
        if size > max_bytes:
            raise ValidationError(
                f"The list takes {size} bytes on each executor; at most {max_bytes} are allowed."
            )
        ship_package(spark)
        sorted_entries = (
            entries.select(xxhash64("key").alias("digest"), "key", "flag")
            .repartitionByRange(1 + size // segment_bytes, "digest")
            .sortWithinPartitions("digest")
        )
        folder = new_work_dir(spark, "digests")
        segments = sorted(
            sorted_entries.mapInArrow(
                partial(_write_segment, folder), "first long, name string"
            ).collect()
        )
        for _, name in segments:
            spark.sparkContext.addFile(f"{folder}/{name}")
        return cls(
            tuple(name for _, name in segments),
            tuple(first_digest for first_digest, _ in segments),
        )

    def look_up(self, keys: Sequence[str]) -> np.ndarray:
        """Return each key's flag as 0 or 1, or ``NOT_FOUND`` if the key is missing."""
        digests = np.array(
            [xxh64_intdigest(key.encode(), _SPARK_SEED) for key in keys], np.uint64
        ).view(np.int64)
        segment_ids = (
            np.searchsorted(np.array(self.first_digests, np.int64), digests, "right")
            - 1
        )
        key_array = pa.array(keys, pa.string())
        flags = np.full(len(keys), NOT_FOUND, np.int8)
        for segment_id in np.unique(segment_ids[segment_ids >= 0]):
            idx = np.flatnonzero(segment_ids == segment_id)
            with pa.memory_map(SparkFiles.get(self.files[segment_id])) as file:
                flags[idx] = search_segment(
                    pa.ipc.open_file(file).get_batch(0),
                    digests[idx],
                    key_array.take(idx),
                )
        return flags


def search_segment(
    segment: pa.RecordBatch, digests: np.ndarray, keys: pa.StringArray
) -> np.ndarray:
    """Look up flags with a vectorized binary search on digests, comparing keys to resolve hash collisions."""
    stored_digests = segment["digest"].to_numpy()
    flags = np.full(len(digests), NOT_FOUND, np.int8)
    pending = np.arange(len(digests))
    positions = np.searchsorted(stored_digests, digests)
    while len(pending):
        hit = (positions < len(stored_digests)) & (
            stored_digests.take(positions, mode="clip") == digests[pending]
        )
        pending, positions = pending[hit], positions[hit]
        key_matches = pc.equal(
            segment["key"].take(positions), keys.take(pending)
        ).to_numpy(zero_copy_only=False)
        flags[pending[key_matches]] = (
            segment["flag"].take(positions[key_matches]).to_numpy(zero_copy_only=False)
        )
        pending = pending[~key_matches]
        positions = positions[~key_matches] + 1
    return flags


def _write_segment(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a segment to a file unique to this task attempt. Only a successful attempt reports its file name."""
    if batch_list := list(batches):
        entries = pa.concat_batches(batch_list)
        name = f"digests-{uuid4().hex}.arrow"
        with create_file(folder, name) as stream, pa.ipc.new_file(
            stream, entries.schema
        ) as writer:
            writer.write_batch(entries)
        yield pa.record_batch({"first": entries["digest"][:1], "name": [name]})
