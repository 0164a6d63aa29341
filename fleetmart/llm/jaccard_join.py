"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated into one weighted node.
2. Nodes that share a MinHash band are candidates. Large buckets are split into bounded tiles that
   together cover every pair in the bucket.
3. Each tile compares the signatures of its pairs 32 values at a time, and prunes a pair as soon as its
   posterior probability of reaching the threshold falls below the tolerance.
4. The remaining pairs are verified with exact Jaccard similarity on the shingles of the full texts.
5. The resulting edges are counted per node, and their connected components form the clusters.

Pairs are never materialized as rows. Tiles emit them as bit matrices, and verification emits edge
counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fleetmart.errors import ValidationError
from fleetmart.llm import minhash
from fleetmart.llm.arrays import as_lists, offsets_from_sizes, concat_ranges, run_starts
from fleetmart.llm.components import connected_components
from fleetmart.llm.documents import (
    document_sort_key,
    join_document_results,
    filter_kept_documents,
    row_key,
)
from fleetmart.llm.tasks import map_slices, split_by_size, stage, with_computed_columns
from fleetmart.sources.workspace import release_materialized, releasing_intermediates

_TILE_SHINGLES = 1 << 19
_PAIRS_PER_BATCH = 1 << 17
_MAX_STEPS = 32


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-7,
    tile_nodes: int = 640,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the cluster),
    ``n_links`` (the number of other rows it links to, including exact duplicates), ``class_size``,
    ``kept`` (true for exactly one row per cluster, which has that smallest id) and ``text_key``. Every
    link is verified exactly. The number of bands is chosen so that the probability of missing a pair
    at the threshold is below ``tolerance``.

    A text shorter than ``shingle_words`` is treated as a single shingle. A text that is null or has no
    words has no links. Null ids sort last, and duplicate rows are counted individually.
    """
    steps = _comparison_steps(threshold, tolerance)
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    values_per_step = minhash.BANDS_PER_STEP * minhash.BAND_VALUES
    prune = partial(
        _prune_candidates,
        [
            minhash.min_required_matches(
                threshold_fraction, tolerance, (step + 1) * values_per_step
            )
            for step in range(steps)
        ],
    )
    verify = partial(_verify_candidates, threshold_fraction, shingle_words)
    with releasing_intermediates() as keep:
        sketches = _compute_sketches(
            documents, shingle_words, steps * minhash.BANDS_PER_STEP
        )
        nodes = _dedupe_shingle_sets(sketches)
        cells = map_slices(
            _build_tiles(nodes, tile_nodes), "nodes array<long>, pairs binary", prune
        )
        cells = stage(cells.withColumn("cell", monotonically_increasing_id()))
        links = stage(
            map_slices(
                _with_texts(cells, nodes, documents),
                "node long, root long, links long",
                verify,
            )
        )
        return keep(stage(_assign_row_clusters(sketches, _cluster_nodes(nodes, links))))


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep one document per cluster found by ``cluster_near_duplicates``, preserving all columns."""
    return filter_kept_documents(
        documents, cluster_near_duplicates(documents, **options)
    )


def _comparison_steps(threshold: float, tolerance: float) -> int:
    if not (0 < threshold <= 1 and 0 < tolerance < 1):
        raise ValidationError(
            "The threshold must be in (0, 1] and the tolerance in (0, 1)."
        )
    band_miss_prob = 1 - threshold**minhash.BAND_VALUES
    steps = (
        math.ceil(math.log(tolerance, band_miss_prob) / minhash.BANDS_PER_STEP)
        if band_miss_prob
        else 1
    )
    if steps > _MAX_STEPS:
        raise ValidationError(
            "The signatures would be too long. Raise the threshold or the tolerance."
        )
    return steps


def _compute_sketches(
    documents: DataFrame, shingle_words: int, num_bands: int
) -> DataFrame:
    """Assign each row a unique id and compute the size, 128-bit digest and band keys of its shingle set."""

    def sketch_batch(texts: pa.StringArray) -> Sequence:
        sets = minhash.shingle_sets(texts, shingle_words)
        band_keys = as_lists(
            minhash.minhash_signatures(sets, num_bands).ravel(),
            np.arange(len(sets) + 1) * num_bands,
        )
        return (
            [len(shingles) for shingles in sets],
            [xxh3_128_digest(shingles) for shingles in sets],
            band_keys,
        )

    texts = documents.select(*row_key(), "text")
    sketches = with_computed_columns(
        texts, col("text"), "size int, digest binary, keys array<long>", sketch_batch
    )
    return stage(sketches.drop("text").withColumn("row", monotonically_increasing_id()))


def _dedupe_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per non-empty shingle set, identified by its representative row and weighted by row count."""
    distinct_sets = (
        sketches.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            count("*").alias("weight"),
            F.min(document_sort_key()).alias("leader"),
            first("keys").alias("keys"),
        )
    )
    return stage(distinct_sets.withColumn("node", col("leader.row")))


def _build_tiles(nodes: DataFrame, tile_nodes: int) -> DataFrame:
    """Return one row per pair of slices of a bucket, including self-pairs, with the lower slice's members first."""
    band_entries = nodes.select("node", "size", posexplode("keys").alias("band", "key"))
    num_slices = greatest(
        ceil(col("nodes") / tile_nodes), ceil(col("shingles") / _TILE_SHINGLES)
    )
    buckets = stage(
        band_entries.groupBy("band", "key")
        .agg(count("*").alias("nodes"), F.sum("size").alias("shingles"))
        .filter(col("nodes") > 1)
        .select("band", "key", num_slices.cast("int").alias("slices"))
    )
    members = (
        band_entries.join(buckets, ["band", "key"])
        .join(nodes.select("node", "keys"), "node")
        .withColumn("own", pmod(xxhash64("node"), "slices").cast("int"))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
    )
    member = struct((col("own") > col("other")).alias("upper"), "node", "keys")
    return (
        members.groupBy(
            "band",
            "key",
            least("own", "other").alias("low"),
            greatest("own", "other").alias("high"),
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .select("band", (col("low") == col("high")).alias("within"), "members")
    )


def _prune_candidates(
    needed: Sequence[int], tiles: pa.RecordBatch
) -> Iterator[Sequence]:
    """Prune candidate pairs and emit a cell (node ids and a packed adjacency matrix) per tile with pairs remaining."""
    members = tiles["members"].flatten()
    sizes = pc.list_value_length(tiles["members"]).to_numpy()
    nodes = members.field("node").to_numpy()
    offsets = offsets_from_sizes(sizes)
    band_keys = members.field("keys").flatten().to_numpy().reshape(len(nodes), -1)
    tile_idx = np.repeat(np.arange(len(sizes)), sizes)
    bucket_bands = tiles["band"].to_numpy()[tile_idx]
    upper_sizes = np.bincount(
        tile_idx, members.field("upper").to_numpy(zero_copy_only=False)
    ).astype(int)
    # Pair each member with the rest of its tile, starting at the next member (one slice) or the upper slice (two).
    next_idx = np.arange(1, len(nodes) + 1)
    ends = offsets[1:][tile_idx]
    upper_starts = (offsets[1:] - upper_sizes)[tile_idx]
    cross_slice_starts = np.where(next_idx <= upper_starts, upper_starts, ends)
    pair_starts = np.where(
        tiles["within"].to_numpy(zero_copy_only=False)[tile_idx],
        next_idx,
        cross_slice_starts,
    )
    pair_counts = ends - pair_starts
    for start, end in split_by_size(
        np.add.reduceat(pair_counts, offsets[:-1]), _PAIRS_PER_BATCH
    ):
        batch = slice(offsets[start], offsets[end])
        left = np.repeat(np.arange(batch.stop - batch.start), pair_counts[batch])
        right = concat_ranges(pair_starts[batch] - batch.start, pair_counts[batch])
        left, right = minhash.filter_candidate_pairs(
            band_keys[batch], bucket_bands[batch], left, right, needed
        )
        pair_offsets = [*np.flatnonzero(run_starts(tile_idx[batch][left])), len(left)]
        if cells := [
            _pack_cell(nodes[batch], left[low:high], right[low:high])
            for low, high in pairwise(pair_offsets)
        ]:
            yield list(zip(*cells))


def _pack_cell(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, bytes]:
    start = left[0]
    is_paired = np.zeros(right.max() + 1 - start, bool)
    is_paired[left - start] = is_paired[right - start] = True
    slots = np.cumsum(is_paired) - 1
    adjacency = np.zeros((slots[-1] + 1, slots[-1] + 1), bool)
    adjacency[slots[left - start], slots[right - start]] = True
    return nodes[start + np.flatnonzero(is_paired)], np.packbits(adjacency).tobytes()


def _with_texts(cells: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Attach the weight and a representative text to each node in each cell."""
    slots = cells.select("cell", posexplode("nodes").alias("slot", "node"))
    candidates = nodes.select(
        "node", "weight", "leader.doc_id", "leader.text_key"
    ).join(slots, "node", "left_semi")
    texts = join_document_results(
        documents.select("doc_id", "text"), candidates, "wanted", "inner"
    )
    texts = texts.select("wanted.node", "wanted.weight", "text").dropDuplicates(
        ["node"]
    )
    members = sort_array(collect_list(struct("slot", "node", "weight", "text"))).alias(
        "members"
    )
    return (
        slots.join(texts, "node")
        .groupBy("cell")
        .agg(members)
        .join(cells.select("cell", "pairs"), "cell")
    )


def _verify_candidates(
    threshold: Fraction, shingle_words: int, cells: pa.RecordBatch
) -> Iterator[Sequence]:
    """Verify pairs exactly. Per cell, emit each linked node, its component's minimum id and total neighbour weight."""
    members = cells["members"].flatten()
    nodes = members.field("node").to_numpy()
    weights = members.field("weight").to_numpy()
    sets = minhash.shingle_sets(members.field("text").cast(pa.string()), shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    offsets = offsets_from_sizes(
        pc.list_value_length(cells["members"]).to_numpy()
    ).tolist()
    for (start, end), packed_pairs in zip(
        pairwise(offsets), cells["pairs"].to_pylist()
    ):
        cell_slice = slice(start, end)
        left, right = np.divmod(
            np.flatnonzero(np.unpackbits(np.frombuffer(packed_pairs, np.uint8))),
            end - start,
        )
        intersection = minhash.intersection_sizes(sets[cell_slice])[left, right].astype(
            np.int64
        )
        union = sizes[cell_slice][left] + sizes[cell_slice][right] - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts[cell_slice], left, weights[cell_slice][right])
        np.add.at(link_counts[cell_slice], right, weights[cell_slice][left])
        roots[cell_slice] = _local_connected_components(nodes[cell_slice], left, right)
    yield nodes[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]


def _local_connected_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = nodes.copy()
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels


def _cluster_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the cluster's ``keeper`` for each digest with duplicates or links."""
    members = stage(
        nodes.select("node", "digest", "weight", "leader")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("n_links", col("weight") - 1 + coalesce("links", lit(0)))
        .filter(col("n_links") > 0)
        .join(connected_components(links.select("node", "root")), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = stage(
        members.groupBy("root").agg(
            F.sum("weight").alias("class_size"), F.min("leader").alias("keeper")
        )
    )
    digest_clusters = stage(
        members.join(clusters, "root").select(
            "digest", "n_links", "class_size", "keeper"
        )
    )
    release_materialized(members, clusters)
    return digest_clusters


def _assign_row_clusters(sketches: DataFrame, digest_clusters: DataFrame) -> DataFrame:
    """Assign each row to the cluster of its shingle set, or to a singleton cluster if there is none."""
    is_singleton = isnull("class_size")
    return sketches.join(digest_clusters, "digest", "left").select(
        "doc_id",
        when(is_singleton, col("doc_id"))
        .otherwise(col("keeper.doc_id"))
        .alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (is_singleton | (col("keeper.row") == col("row"))).alias("kept"),
        "text_key",
    )
