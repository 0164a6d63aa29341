"""Exact deduplication using deterministic block ids.

Each text is split into fixed-size blocks, and sorting assigns each distinct block an integer id.
Adjacent ids are paired and the pairs are assigned ids in the same way, until one id remains per
text. Two texts end with the same id at the same level if and only if they are equal. Equality
never depends on a hash, and no shuffled row is larger than a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from fleetmart.errors import ValidationError
from fleetmart.llm.arrays import as_binary, concat_ranges
from fleetmart.llm.documents import (
    document_sort_key,
    filter_kept_documents,
    row_key,
    text_or_empty,
)
from fleetmart.llm.tasks import map_slices, stage
from fleetmart.llm.words import WHITE_SPACE
from fleetmart.sources.workspace import release_materialized

BLOCK_BYTES = 2048
_SORT_GROUPS = 1 << 20
_COMBINE_BYTES = 8 << 20
_PADDING_ID = -1
_METADATA_COLUMNS = ("doc_id", "text_key", "n_chars", "text_sha256")
_PIECE_SCHEMA = "row long, position int, width int, ticket long, value binary"
_BLOCK_SCHEMA = (
    f"{_PIECE_SCHEMA}, doc_id long, text_key long, n_chars int, text_sha256 binary"
)


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id. Returns one
    row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (of the text without whitespace) and ``text_key``.

    Null texts are treated as empty, and null ids sort last. Duplicate rows are counted
    individually, and exactly one row per group is kept.
    """
    if block_bytes < 1:
        raise ValidationError("Blocks must have at least one byte.")
    content_ids = _compute_content_ids(documents, block_bytes)
    duplicate_groups = stage(
        content_ids.groupBy("level", "name")
        .agg(
            count("*").alias("size"),
            F.min(document_sort_key((-col("n_chars")).alias("shortness"))).alias(
                "keeper"
            ),
        )
        .filter(col("size") > 1)
    )
    is_unique = isnull("size")
    return content_ids.join(duplicate_groups, ["level", "name"], "left").select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keeper.doc_id")).alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (is_unique | (col("keeper.row") == col("row"))).alias("kept"),
        lower(F.hex("text_sha256")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows kept by ``exact_duplicates``, preserving all input columns."""
    return filter_kept_documents(documents, exact_duplicates(documents, block_bytes))


def _compute_content_ids(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return each row's metadata, its content id (``name``) and the ``level`` at which it reduced to that id."""
    texts = documents.select(
        monotonically_increasing_id().alias("row"),
        *row_key(),
        length(text_or_empty()).alias("n_chars"),
        text_or_empty().cast("binary").alias("text"),
    )
    levels = [
        _assign_piece_ids(
            map_slices(
                texts,
                _BLOCK_SCHEMA,
                partial(_split_blocks, block_bytes, _MapSideCombiner()),
                _COMBINE_BYTES,
            )
        )
    ]
    max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        pairs = _pair_adjacent_ids(levels[-1])
        levels.append(
            _assign_piece_ids(
                map_slices(
                    pairs,
                    _PIECE_SCHEMA,
                    partial(_pack_pairs, _MapSideCombiner()),
                    _COMBINE_BYTES,
                )
            )
        )
    final_ids = (
        piece_ids.filter(col("width") == 1).select(
            "row", lit(level).alias("level"), "name"
        )
        for level, piece_ids in enumerate(levels)
    )
    metadata = levels[0].filter(col("position") == 0).select("row", *_METADATA_COLUMNS)
    content_ids = stage(
        metadata.join(reduce(lambda acc, df: acc.union(df), final_ids), "row")
    )
    release_materialized(*levels)
    return content_ids


def _assign_piece_ids(pieces: DataFrame) -> DataFrame:
    """Replace each piece's value with an id (``name``) built from its sort group and its rank in that group.

    The hash only selects the group, to distribute the sort. Pieces are materialized first because
    their ``row`` and ``ticket`` values would change if a lost task were recomputed.
    """
    pieces = stage(pieces)
    values = pieces.filter(isnotnull("value")).select(
        "ticket", "value", pmod(xxhash64("value"), lit(_SORT_GROUPS)).alias("group")
    )
    rank = dense_rank().over(Window.partitionBy("group").orderBy("value"))
    id_lookup = values.select("ticket", (shiftleft("group", 32) + rank).alias("name"))
    piece_ids = stage(pieces.drop("value").join(id_lookup, "ticket").drop("ticket"))
    release_materialized(pieces)
    return piece_ids


def _pair_adjacent_ids(piece_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids in texts that still have more than one. A leftover id is paired with ``_PADDING_ID``."""
    is_left = col("position") % 2 == 0
    return (
        piece_ids.filter(col("width") > 1)
        .groupBy(
            "row",
            shiftright("position", 1).alias("pair"),
            shiftright(col("width") + 1, 1).alias("pairs"),
        )
        .agg(
            F.max(when(is_left, col("name"))).alias("left"),
            F.max(when(is_left, _PADDING_ID).otherwise(col("name"))).alias("right"),
        )
    )


class _MapSideCombiner:
    """Deduplicates values before the shuffle, so a hot value reaches the sort only once per batch."""

    def __init__(self):
        self._issued = 0

    def __call__(self, values: pa.BinaryArray) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return join keys shared by equal values in this batch, and the values with later duplicates set to null."""
        encoded = values.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        is_duplicate = np.ones(len(codes), bool)
        is_duplicate[np.unique(codes, return_index=True)[1]] = False
        join_keys = (TaskContext.get().partitionId() << 33) + self._issued + codes
        self._issued += len(encoded.dictionary)
        return join_keys, encoded.dictionary.take(pa.array(codes, mask=is_duplicate))


def _split_blocks(
    block_bytes: int, tickets: _MapSideCombiner, rows: pa.RecordBatch
) -> Iterator[Sequence]:
    blocks, block_counts, digests = [], [], []
    for text in rows["text"]:
        normalized = text.as_py().translate(None, WHITE_SPACE)
        starts = range(0, len(normalized) or 1, block_bytes)
        blocks += [normalized[start : start + block_bytes] for start in starts]
        block_counts.append(len(starts))
        digests.append(hashlib.sha256(normalized).digest())
    row_idx = np.repeat(np.arange(len(block_counts)), block_counts)
    position = concat_ranges(0, np.array(block_counts))
    metadata = (
        rows.append_column("text_sha256", pa.array(digests))
        .select(_METADATA_COLUMNS)
        .take(pa.array(row_idx, mask=position > 0))
    )
    yield rows["row"].take(row_idx), position, np.repeat(
        block_counts, block_counts
    ), *tickets(pa.array(blocks)), *metadata.columns


def _pack_pairs(tickets: _MapSideCombiner, pairs: pa.RecordBatch) -> Iterator[Sequence]:
    ids = (
        np.column_stack([pairs["left"].to_numpy(), pairs["right"].to_numpy()])
        .astype(">i8")
        .ravel()
    )
    yield pairs["row"], pairs["pair"], pairs["pairs"], *tickets(
        as_binary(ids, np.arange(0, len(ids) + 1, 2))
    )
