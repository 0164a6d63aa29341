"""SentencePiece encoding and decoding, using a lookup table of distinct chunks.

A chunk is a run of whitespace markers plus the following word. As long as no piece in the model
has a marker after a non-marker character, pieces never cross chunk boundaries, so a text's token
ids are the concatenation of its chunks' ids.

Spark finds the distinct recurring chunks in the corpus and segments each one once. The resulting
lookup table is capped in size and broadcast, so tasks can reassemble the ids by position without
shuffling the texts. Chunks missing from the table are segmented once per slice of texts, so the
output does not depend on the table's contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    log2,
    octet_length,
)
from sentencepiece import SentencePieceProcessor

from fleetmart.errors import ValidationError
from fleetmart.llm.arrays import (
    as_binary,
    as_lists,
    flatten_bytes,
    flatten_lists,
    offsets_from_sizes,
)
from fleetmart.llm.documents import text_or_empty
from fleetmart.llm.tasks import map_slices, ship_package, stage, with_computed_columns
from fleetmart.sources.workspace import release_materialized

TABLE_BYTES = 8 << 20
_COUNT_BATCH_BYTES = 4 << 20
_MARKER = "▁"


class PieceModel:
    """A SentencePiece model whose pieces never cross chunk boundaries. Chunks represent markers as spaces."""

    def __init__(self, model_file: str):
        self._content = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._content)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if _MARKER not in pieces or any(
            _MARKER in piece.lstrip(_MARKER) for piece in pieces
        ):
            raise ValidationError(
                "The model's pieces can cross white space, so chunks cannot be encoded alone."
            )
        probe = f"  a  {''.join(map(chr, range(1, 0xD800)))} "
        if processor.normalize(probe) != f" {probe}".replace(" ", _MARKER):
            raise ValidationError(
                "The model must add one leading marker and leave the text as it is otherwise."
            )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each chunk.

        The leading marker is stripped because SentencePiece adds it back, except for empty input.
        """
        marker_ids = [self._processor.piece_to_id(_MARKER)]
        words = [chunk[1:] for chunk in chunks.to_numpy(zero_copy_only=False)]
        encoded = (
            [ids or marker_ids for ids in self._processor.encode(words, num_threads=1)]
            if words
            else []
        )
        return as_lists(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            offsets_from_sizes([len(ids) for ids in encoded]),
        )

    def encode(
        self, texts: pa.StringArray, lookup: pa.Table, add_begin: bool, add_end: bool
    ) -> pa.ListArray:
        chunks, text_offsets = split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        # Build the hash table on the slice, which is the smaller side, and probe it with the lookup table.
        match_indices = pc.index_in(
            lookup["chunk"], dict_encoded.dictionary
        ).combine_chunks()
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
        entries = pa.concat_arrays(
            [
                lookup["ids"]
                .filter(match_indices.is_valid())
                .combine_chunks()
                .cast(pa.list_(pa.int32())),
                self.segment(dict_encoded.dictionary.take(misses)),
            ]
        )
        entry_indices = np.empty(len(entries), np.int32)
        entry_indices[np.concatenate((hits, misses))] = np.arange(len(entries))
        ids, offsets = flatten_lists(
            entries.take(entry_indices[dict_encoded.indices.to_numpy()])
        )
        offsets = offsets[text_offsets]
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self._processor.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self._processor.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return as_lists(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids, offsets = flatten_lists(id_lists)
        texts = [
            self._processor.decode(ids[start:end].tolist()) or ""
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.array(texts, pa.string())


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = False,
    with_decoded: bool = False,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Add an ``ids`` column matching SentencePiece's encoding of each full text.

    ``with_decoded`` also adds the ``decoded`` text in the same pass. Null text is treated as empty,
    and empty text yields only the requested BOS and EOS ids. Each row is encoded independently.
    The broadcast chunk lookup table is limited to ``table_bytes``.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model)
    broadcast_lookup = sc.broadcast(
        _build_chunk_lookup(documents, broadcast_model, table_bytes)
    )

    def encode(texts: pa.StringArray) -> Sequence:
        ids = broadcast_model.value.encode(
            texts, broadcast_lookup.value, add_begin, add_end
        )
        return (ids, broadcast_model.value.decode(ids)) if with_decoded else (ids,)

    schema_ddl = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_computed_columns(documents, col("text"), schema_ddl, encode)


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null ids are skipped, and a null array is treated as empty."""
    ship_package(rows.sparkSession)
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(id_lists)

    return rows.withColumn(
        "decoded", arrow_udf(decode, "string")(coalesce(array_compact("ids"), array()))
    )


def split_chunks(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return all chunks in order, plus each text's offset into them. Empty text yields no chunks."""
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, _MARKER, " "), ""
        )
    )
    is_marker = data == ord(" ")
    is_chunk_start = is_marker.copy()
    is_chunk_start[1:] &= ~is_marker[:-1]
    is_chunk_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_chunk_start)
    return as_binary(data, np.append(starts, len(data))), np.searchsorted(
        starts, offsets
    )


def _build_chunk_lookup(
    documents: DataFrame, broadcast_model: Broadcast[PieceModel], table_bytes: int
) -> pa.Table:
    """Build a lookup table from recurring chunks to token ids.

    Chunks are bucketed by frequency. Buckets are added from most to least frequent until the next
    one would exceed ``table_bytes``.
    """

    def segment(rows: pa.RecordBatch) -> Iterator[Sequence]:
        yield *rows.columns, broadcast_model.value.segment(rows["chunk"])

    texts = documents.select(text_or_empty().alias("text"))
    counts = map_slices(
        texts, "chunk binary, uses long", _count_recurring_chunks, _COUNT_BATCH_BYTES
    )
    distinct_chunks = counts.groupBy("chunk").agg(
        (4 * log2(F.sum("uses"))).cast("int").alias("frequency")
    )
    encoded = stage(
        map_slices(
            distinct_chunks, "chunk binary, frequency int, ids array<int>", segment
        )
    )
    bucket_sizes = (
        encoded.groupBy("frequency")
        .agg(F.sum(octet_length("chunk") + 4 * F.size("ids") + 8))
        .collect()
    )
    selected_buckets = []
    remaining_bytes = table_bytes
    for frequency, size in sorted(bucket_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - size) >= 0:
            selected_buckets.append(frequency)
    lookup = (
        encoded.filter(col("frequency").isin(selected_buckets))
        .select("chunk", "ids")
        .toArrow()
        .combine_chunks()
    )
    release_materialized(encoded)
    return lookup


def _count_recurring_chunks(rows: pa.RecordBatch) -> Iterator[Sequence]:
    counts = pc.value_counts(split_chunks(rows["text"].cast(pa.string()))[0])
    yield counts.filter(pc.greater(counts.field("counts"), 1)).flatten()
