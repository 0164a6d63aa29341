"""Substring deduplication that finds repeated passages by doubling the window length at each level.

A window of words can only be repeated if both of its halves are. Short windows are therefore
counted first, and only spans in which every window is repeated (the candidate passages) advance
to the next level, where the window is twice as long.

Each level hash-partitions its passages into blocks of a few megabytes. A block sends each window
hash at most twice to the bucket responsible for it, and receives one flag per hash. Windows are
never exploded into rows, and skew is bounded: even a passage shared by a third of the corpus
sends at most two copies of each hash per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    xxhash64,
    zip_with,
)

from fleetmart.errors import ValidationError
from fleetmart.llm.arrays import as_binary, as_lists, flatten_bytes, run_starts
from fleetmart.llm.documents import join_document_results, row_key, text_or_empty
from fleetmart.llm.tasks import arrow_schema, ship_package, unused_column_name, stage
from fleetmart.llm.words import WORD, Words, window_hashes
from fleetmart.session import get_shuffle_partitions
from fleetmart.sources.relations import create_small_dataframe
from fleetmart.sources.workspace import release_materialized

BLOCK_BYTES = 4 << 20
_BYTES_PER_WORD = 6
_PASSAGE_SCHEMA = "doc_id long, text_key long, start int, text string"
_REMOVAL_SCHEMA = (
    "doc_id long, text_key long, spans array<struct<start: int, end: int>>"
)
_PACKET_SCHEMA = "block int, bucket int, payload binary"


def remove_repeated_windows(
    documents: DataFrame,
    window: int = 20,
    first_length: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position in the document. Windows are
    taken from the original input and compared by 128-bit hash. Doubling starts at no fewer than
    ``first_length`` words. It stops when no candidates remain, or at ``window``, since longer
    repeats are unions of windows of that length.

    Adds ``n_words``, ``n_removed``, ``removed`` (zero-based, end-exclusive word spans) and
    ``kept_text`` (the remaining words, joined by single spaces). Null text has no words, and null
    ids sort last. Rows with the same id and text count as one document and get the same result.
    Rows that share only the id are separate documents, ordered deterministically.
    """
    if min(window, first_length) < 1:
        raise ValidationError("Windows must have at least one word.")
    result_col = unused_column_name(documents)
    df = join_document_results(
        documents,
        _find_removal_spans(documents, window, first_length, block_bytes),
        result_col,
        "left",
    )
    words_col = unused_column_name(df)
    df = df.withColumns(
        {
            words_col: regexp_extract_all(text_or_empty(), lit(WORD), 0),
            "removed": coalesce(col(result_col)["spans"], array()),
        }
    )
    retained_segments = zip_with(
        array_prepend("removed.end", 0),
        array_append("removed.start", F.size(words_col)),
        lambda start, end: F.slice(words_col, start + 1, end - start),
    )
    return df.withColumns(
        {
            "n_words": F.size(words_col).cast("long"),
            "n_removed": aggregate(
                "removed",
                lit(0).cast("long"),
                lambda total, span: total + span.end - span.start,
            ),
            "kept_text": concat_ws(" ", flatten(retained_segments)),
        }
    ).drop(result_col, words_col)


def repeated_passages(
    documents: DataFrame, first_length: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the repeated passages at each level, doubling the window from ``first_length`` until none remain.

    Each row is a maximal span of a document in which every window of ``length`` words occurs at
    least twice in the corpus. The columns are ``length``, ``doc_id``, ``start`` (zero-based word
    offset) and ``text``. Nulls and duplicate ids are handled as in ``remove_repeated_windows``.
    """
    if first_length < 1:
        raise ValidationError("Windows must have at least one word.")
    all_passages = create_small_dataframe(
        documents.sparkSession, [], f"length int, {_PASSAGE_SCHEMA}"
    )
    passages = _documents_to_passages(documents)
    length = first_length
    while num_blocks := _block_count(passages, block_bytes):
        passages = stage(
            _run_level(
                passages,
                _RepeatFilterLevel(length, length, np.dtype("<u8")),
                num_blocks,
            )
        )
        all_passages = all_passages.unionByName(
            passages.withColumn("length", lit(length))
        )
        length *= 2
    return all_passages.drop("text_key")


def _find_removal_spans(
    documents: DataFrame, window: int, first_length: int, block_bytes: int
) -> DataFrame:
    levels = [_DuplicateMarkingLevel(window)]
    length = window
    while length > 1 and (length := (length + 1) // 2) >= first_length:
        levels.insert(0, _RepeatFilterLevel(length, window))
    result = _documents_to_passages(documents)
    for level in levels:
        candidates = result
        num_blocks = _block_count(candidates, block_bytes)
        if not num_blocks:
            release_materialized(candidates)
            return create_small_dataframe(documents.sparkSession, [], _REMOVAL_SCHEMA)
        result = stage(_run_level(candidates, level, num_blocks))
        release_materialized(candidates)
    return result


def _documents_to_passages(documents: DataFrame) -> DataFrame:
    return documents.select(
        *row_key(), lit(0).alias("start"), text_or_empty().alias("text")
    )


def _block_count(passages: DataFrame, block_bytes: int) -> int:
    return -(
        -(passages.agg(F.sum(octet_length("text"))).first()[0] or 0) // block_bytes
    )


class _Block:
    """The passages of one block, sorted in corpus order so that recomputation produces identical requests."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "text_key", "start")]
        )
        self.words = Words(self.rows["text"].combine_chunks().cast(pa.string()))

    def locate(
        self, word_indices: np.ndarray
    ) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
        """Map word indices in the block to their ``doc_id``, ``text_key`` and position in the document."""
        row_indices = self.words.text_of(word_indices)
        positions = (
            word_indices
            - self.words.offsets[row_indices]
            + self.rows["start"].to_numpy()[row_indices]
        )
        return (
            self.rows["doc_id"].take(row_indices),
            self.rows["text_key"].to_numpy()[row_indices],
            positions.astype(np.int32),
        )


@dataclass(frozen=True)
class _RepeatFilterLevel:
    """A level that keeps spans of at least ``least_words`` words in which every window is repeated.

    By default, only 32 bits of each hash are sent to a bucket. Hash collisions produce
    false-positive candidates, which a later level filters out.
    """

    length: int
    least_words: int
    record: np.dtype = np.dtype("<u4")
    fields = _PASSAGE_SCHEMA

    def ask(self, block: _Block) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the request records, their keys in ascending order, and the state needed by ``conclude``."""
        starts = block.words.window_starts(self.length)
        keys = window_hashes(block.words.hashes(), self.length)[starts]
        sorted_keys = np.sort(keys)
        request_keys = np.concatenate(
            (sorted_keys[:2], sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]])
        )
        return (
            request_keys.astype(self.record),
            request_keys,
            (starts, keys, request_keys),
        )

    def answer(self, records: np.ndarray) -> np.ndarray:
        """Flag the records whose key occurs at least twice."""
        sorted_records = np.sort(records)
        return _is_in(records, sorted_records[~run_starts(sorted_records)])

    def conclude(
        self, block: _Block, request_state: tuple, flags: np.ndarray
    ) -> Sequence:
        starts, keys, request_keys = request_state
        starts = starts[_is_in(keys, request_keys[flags])]
        run_offsets = np.flatnonzero(
            run_starts(starts - np.arange(len(starts)), block.words.text_of(starts))
        )
        sizes = np.diff(run_offsets, append=len(starts)) + self.length - 1
        span_starts, sizes = (
            starts[run_offsets][sizes >= self.least_words],
            sizes[sizes >= self.least_words],
        )
        return *block.locate(span_starts), [
            block.words.text(start, start + size)
            for start, size in zip(span_starts, sizes)
        ]


@dataclass(frozen=True)
class _DuplicateMarkingLevel:
    """The final level, which marks all but the first occurrence of each window for removal."""

    length: int
    record = np.dtype(
        [("key", "<u8"), ("check", "<u8"), ("doc_id", "<i8"), ("text_key", "<i8")]
    )
    fields = _REMOVAL_SCHEMA

    def ask(self, block: _Block) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the request records, keys and state, as in ``_RepeatFilterLevel.ask``.

        Only a window's first occurrence in the block is sent, since no other can be first in the corpus.
        """
        starts = block.words.window_starts(self.length)
        keys, checksums = (
            window_hashes(block.words.hashes(seed), self.length)[starts]
            for seed in (0, 1)
        )
        order = np.argsort(keys, kind="stable")
        first_idx = order[run_starts(keys[order], checksums[order])]
        doc_ids, text_keys, _ = block.locate(starts)
        records = np.rec.fromarrays(
            (
                keys[first_idx],
                checksums[first_idx],
                _fill_null_with_max(doc_ids)[first_idx],
                text_keys[first_idx],
            ),
            self.record,
        )
        return records, keys[first_idx], (starts, first_idx)

    def answer(self, records: np.ndarray) -> np.ndarray:
        """Flag the earliest occurrence of each distinct window."""
        table = pa.table({name: records[name] for name in self.record.names})
        order = pc.sort_indices(
            table, [(name, "ascending") for name in self.record.names]
        ).to_numpy()
        is_earliest = np.empty(len(records), bool)
        is_earliest[order] = run_starts(records["key"][order], records["check"][order])
        return is_earliest

    def conclude(
        self, block: _Block, request_state: tuple, flags: np.ndarray
    ) -> Sequence:
        starts, first_idx = request_state
        doc_ids, text_keys, positions = block.locate(
            np.delete(starts, first_idx[flags])
        )
        is_new_document = run_starts(_fill_null_with_max(doc_ids), text_keys)
        is_new_span = is_new_document | (np.diff(positions, prepend=0) > self.length)
        spans = pa.StructArray.from_arrays(
            [positions[is_new_span], positions[np.roll(is_new_span, -1)] + self.length],
            ["start", "end"],
        )
        offsets = np.append(np.flatnonzero(is_new_document[is_new_span]), len(spans))
        return (
            doc_ids.filter(is_new_document),
            text_keys[is_new_document],
            as_lists(spans, offsets),
        )


def _run_level(
    passages: DataFrame,
    level: _RepeatFilterLevel | _DuplicateMarkingLevel,
    num_blocks: int,
) -> DataFrame:
    """Run one level: blocks send requests, buckets respond with flags, and blocks apply the responses.

    Both passes over the blocks reuse the same shuffle of the text.
    """
    ship_package(passages.sparkSession)
    # Size the buckets so that each receives roughly one block's worth of bytes.
    num_buckets = -(-num_blocks * level.record.itemsize // _BYTES_PER_WORD)
    packet_schema = arrow_schema(_PACKET_SCHEMA)
    result_schema = arrow_schema(level.fields)

    def build_requests(rows: pa.Table) -> pa.Table:
        records, keys, _ = level.ask(_Block(rows))
        bucket_ids = (
            (keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).astype(np.int32)
        bucket_starts = np.flatnonzero(run_starts(bucket_ids))
        offsets = np.append(bucket_starts, len(records))
        block_ids = pa.repeat(rows["block"][0], len(bucket_starts))
        return pa.table(
            [block_ids, bucket_ids[bucket_starts], as_binary(records, offsets)],
            schema=packet_schema,
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(
            requests["payload"].combine_chunks().cast(pa.binary())
        )
        payloads = as_binary(
            level.answer(data.view(level.record)), offsets // level.record.itemsize
        )
        return pa.table(
            [requests["block"], requests["bucket"], payloads], schema=packet_schema
        )

    def apply_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return result_schema.empty_table()
        flags, _ = flatten_bytes(
            responses.sort_by("bucket")["payload"].combine_chunks().cast(pa.binary())
        )
        block = _Block(rows)
        *_, request_state = level.ask(block)
        return pa.table(
            list(level.conclude(block, request_state, flags.view(bool))),
            schema=result_schema,
        )

    def repartition(rows: DataFrame, key: str, num_groups: int) -> DataFrame:
        return rows.repartitionById(
            min(num_groups, get_shuffle_partitions(rows.sparkSession)), key
        )

    block_id = pmod(xxhash64("doc_id", "text_key"), lit(num_blocks)).cast("int")
    blocks = (
        repartition(passages.withColumn("block", block_id), "block", num_blocks)
        .distinct()
        .groupBy("block")
    )
    requests = repartition(
        blocks.applyInArrow(build_requests, _PACKET_SCHEMA), "bucket", num_buckets
    ).groupBy("bucket")
    responses = repartition(
        requests.applyInArrow(build_responses, _PACKET_SCHEMA), "block", num_blocks
    ).groupBy("block")
    return blocks.cogroup(responses).applyInArrow(apply_responses, level.fields)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _fill_null_with_max(doc_ids: pa.ChunkedArray) -> np.ndarray:
    return pc.fill_null(doc_ids, np.iinfo(np.int64).max).to_numpy()
