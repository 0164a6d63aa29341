"""Approximate nearest neighbour search using multiprobe cross-polytope LSH with exact reranking.

The buckets of each hash table are partitioned into shards. A query is routed once to each shard
containing buckets it probes, and each shard returns only its top candidates. To handle skew, a shard
with too many vectors or queries is split into a grid of bounded cells, so a hot bucket is still
searched in full, across many tasks. The probe count is tuned to the minimum that reaches the target
recall, measured against a brute-force search for a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from fleetmart.errors import ValidationError
from fleetmart.llm.arrays import as_lists, flatten_lists, concat_ranges, run_starts
from fleetmart.llm.cross_polytope import CrossPolytopeHash
from fleetmart.llm.tasks import SLICE_BYTES, arrow_schema, map_slices, stage
from fleetmart.operators.ranking import dedupe_first, top_per_group
from fleetmart.operators.sets import union_all
from fleetmart.sources.relations import create_small_dataframe
from fleetmart.sources.workspace import release_materialized

log = logging.getLogger(__name__)

_BUCKET_VECTORS = 128
_MIN_BITS = 6
_SCORES_PER_BATCH = 1 << 20
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_SHARD_KEYS = ["table", "shard"]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    tables: int = 4,
    sample_queries: int = 128,
    cell_numbers: int = 1 << 21,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``
    (1-based), ``vec_id`` and the exact ``score`` in double precision; ties go to the smaller id. A
    query gets fewer than ``k`` results only if no more vectors are eligible. The probe count is tuned
    to reach ``recall`` on at most ``sample_queries`` distinct queries. Each task holds about
    ``cell_numbers`` vector components from each input.

    Rows are dropped if the id is null, or the vector is null, all zeros, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are
    zero-padded. Identical vectors always tie, so only their ``k + 1`` smallest ids are indexed: the
    rest could never be returned.
    """
    if min(k, tables, sample_queries) < 1 or not 0 < recall <= 1:
        raise ValidationError(
            "Neighbours, tables and sample queries must be positive, and recall in (0, 1]."
        )
    corpus = stage(
        top_per_group(
            _clean_vectors(vectors), ["embedding"], [col("vec_id")], k + 1, "copy"
        ).drop("copy")
    )
    pending = stage(_clean_vectors(queries))
    (vector_count, vector_dim), (query_count, query_dim) = (
        df.agg(F.count("*"), F.max(size("embedding"))).first()
        for df in (corpus, pending)
    )
    results = [
        create_small_dataframe(
            vectors.sparkSession, [], f"{_CANDIDATE_SCHEMA}, rank int"
        )
    ]
    if vector_count and query_count:
        bits = max(_MIN_BITS, round(math.log2(vector_count / _BUCKET_VECTORS)))
        hasher = CrossPolytopeHash(max(vector_dim, query_dim), tables, bits, seed)
        index = _LshIndex(
            corpus, hasher, vector_count, max(1, cell_numbers // hasher.width)
        )
        probes = (
            hasher.buckets
            if vector_count <= k
            else index.probes_for(recall, pending, sample_queries, k)
        )
        # Retry queries that returned fewer than k candidates with more probes.
        while probes < hasher.buckets and not pending.isEmpty():
            neighbours = index.search(pending, k, probes)
            completed_ids = neighbours.filter(col("rank") == k).select("query_id")
            results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
            previous_pending, pending = pending, stage(
                pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            release_materialized(previous_pending)
            probes *= 4
        if not pending.isEmpty():
            results.append(index.search(pending, k, hasher.buckets))
        release_materialized(index.entries)
    release_materialized(corpus, pending)
    return union_all(results).select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    precision = (
        "float" if df.select("embedding").dtypes[0][1] == "array<float>" else "double"
    )
    df = df.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{precision}>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return dedupe_first(valid_df, ["vec_id"], [col("embedding")])


class _LshIndex:
    """LSH index of materialized vectors and their bucket in each hash table."""

    def __init__(
        self,
        vectors: DataFrame,
        hasher: CrossPolytopeHash,
        count: int,
        vectors_per_cell: int,
    ):
        def assign_buckets(batch: pa.RecordBatch) -> Iterator[Sequence]:
            buckets = hasher.assign(_to_matrix(batch["embedding"], hasher.width))
            yield *batch.columns, as_lists(
                buckets.ravel(), np.arange(len(buckets) + 1) * hasher.tables
            )

        self.entries = stage(
            map_slices(
                vectors,
                f"{vectors.schema.toDDL()}, buckets array<long>",
                assign_buckets,
            )
        )
        self._hashing = hasher
        self._cell_vectors = vectors_per_cell
        self._shards = -(-2 * count // vectors_per_cell)

    def probes_for(
        self, recall: float, queries: DataFrame, sample_queries: int, k: int
    ) -> int:
        """Return the minimum number of probes per table that reaches ``recall`` on a sample of queries."""
        hasher = self._hashing
        distinct_queries = dedupe_first(queries, ["embedding"], [col("vec_id")])
        sample = (
            distinct_queries.orderBy(xxhash64("vec_id"))
            .limit(sample_queries)
            .toArrow()
            .sort_by("vec_id")
        )
        query_ids = sample["vec_id"].to_numpy()
        query_matrix = _to_matrix(sample["embedding"].combine_chunks(), hasher.width)

        def brute_force_search(batch: pa.RecordBatch) -> Iterator[Sequence]:
            top_k = _TopKAccumulator(query_ids, query_matrix, k)
            top_k.offer(
                np.arange(len(query_ids)),
                batch["vec_id"].to_numpy(),
                _to_matrix(batch["embedding"], hasher.width),
            )
            yield top_k.columns()

        exact_top_k = _top_k_per_query(
            map_slices(
                self.entries.drop("buckets"), _CANDIDATE_SCHEMA, brute_force_search
            ),
            k,
        )
        # Safe to broadcast and collect: at most k rows per sampled query.
        ground_truth = (
            self.entries.select("vec_id", "buckets")
            .join(broadcast(exact_top_k), "vec_id")
            .toArrow()
        )
        query_indices = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
        neighbour_buckets = flatten_lists(ground_truth["buckets"].combine_chunks())[
            0
        ].reshape(-1, hasher.tables)
        required_hits = math.ceil(recall * len(query_indices))
        depth = 1
        min_probes = np.full(len(query_indices), np.inf)
        while np.isfinite(min_probes).sum() < required_hits:
            depth = min(4 * depth, hasher.buckets)
            for table in range(hasher.tables):
                for query_index, probe_sequence in enumerate(
                    hasher.probe(query_matrix, table, depth)
                ):
                    neighbour_indices = np.flatnonzero(query_indices == query_index)
                    hits, probe_positions = np.nonzero(
                        neighbour_buckets[neighbour_indices, table, None]
                        == probe_sequence
                    )
                    np.minimum.at(
                        min_probes, neighbour_indices[hits], probe_positions + 1
                    )
        probes = int(np.sort(min_probes)[required_hits - 1])
        log.info(
            "Probing %d of %d buckets: sample recall %.3f",
            probes,
            hasher.buckets,
            np.mean(min_probes <= probes),
        )
        return probes

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's top ``k`` vectors from its first ``probes`` buckets in every hash table."""
        hasher = self._hashing
        num_shards = self._shards
        result_schema = arrow_schema(_CANDIDATE_SCHEMA)

        def route_queries(batch: pa.RecordBatch) -> Iterator[Sequence]:
            query_matrix = _to_matrix(batch["embedding"], hasher.width)
            for table in range(hasher.tables):
                buckets = hasher.probe(query_matrix, table, probes)
                buckets = np.take_along_axis(
                    buckets, np.argsort(buckets % num_shards, axis=1), axis=1
                ).ravel()
                query_indices = np.repeat(np.arange(len(query_matrix)), probes)
                starts = np.flatnonzero(run_starts(query_indices, buckets % num_shards))
                bucket_lists = as_lists(buckets, np.append(starts, len(buckets)))
                yield *batch.take(query_indices[starts]).columns, np.full(
                    len(starts), table
                ), buckets[starts] % num_shards, bucket_lists

        def search_cell(entries: pa.Table, routed_queries: pa.Table) -> pa.Table:
            if not (entries.num_rows and routed_queries.num_rows):
                return result_schema.empty_table()
            return pa.table(
                _rerank(entries.sort_by("bucket"), routed_queries, hasher.width, k),
                schema=result_schema,
            )

        routed_schema = (
            f"{queries.schema.toDDL()}, table int, shard long, buckets array<long>"
        )
        routed_queries = stage(
            map_slices(
                queries,
                routed_schema,
                route_queries,
                SLICE_BYTES * hasher.width // max(probes, hasher.width),
            )
        )
        entries = self.entries.select(
            "vec_id", "embedding", posexplode("buckets").alias("table", "bucket")
        )
        entries = entries.withColumn("shard", col("bucket") % num_shards)
        grid_sizes = stage(
            self._slices(entries, "rows").join(
                self._slices(routed_queries, "columns"), _SHARD_KEYS
            )
        )
        cells = _group_by_cell(entries, grid_sizes, "rows", "columns").cogroup(
            _group_by_cell(routed_queries, grid_sizes, "columns", "rows")
        )
        candidates = cells.applyInArrow(search_cell, _CANDIDATE_SCHEMA)
        # A vector appears at most once per table, so limiting to k * tables before the shuffle preserves the top k.
        top_k = stage(
            _top_k_per_query(
                _top_k_per_query(candidates, k * hasher.tables).drop("rank").distinct(),
                k,
            )
        )
        release_materialized(routed_queries, grid_sizes)
        return top_k

    def _slices(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(_SHARD_KEYS).agg(
            ceil(F.count("*") / self._cell_vectors).alias(output_col)
        )


def _group_by_cell(
    df: DataFrame, grid_sizes: DataFrame, partition_axis: str, replication_axis: str
) -> GroupedData:
    """Group rows by shard and grid cell, hashing along ``partition_axis`` and replicating along ``replication_axis``."""
    return (
        df.join(grid_sizes, _SHARD_KEYS)
        .withColumn(partition_axis, pmod(xxhash64("vec_id"), partition_axis))
        .withColumn(
            replication_axis, explode(sequence(lit(0), col(replication_axis) - 1))
        )
        .groupBy(*_SHARD_KEYS, "rows", "columns")
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates, ["query_id"], [desc("score"), col("vec_id")], k, "rank"
    )


def _rerank(
    entries: pa.Table, routed_queries: pa.Table, dim: int, k: int
) -> list[np.ndarray]:
    """Score each probed bucket in a cell against the queries that probe it, returning the top ``k`` per query."""
    ids = entries["vec_id"].to_numpy()
    entry_buckets = entries["bucket"].to_numpy()
    vectors = _to_matrix(entries["embedding"].combine_chunks(), dim)
    top_k = _TopKAccumulator(
        routed_queries["vec_id"].to_numpy(),
        _to_matrix(routed_queries["embedding"].combine_chunks(), dim),
        k,
    )
    probed_buckets, offsets = flatten_lists(routed_queries["buckets"].combine_chunks())
    order = np.argsort(probed_buckets, kind="stable")
    probed_buckets = probed_buckets[order]
    query_indices = np.repeat(np.arange(routed_queries.num_rows), np.diff(offsets))[
        order
    ]
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(probed_buckets)), len(probed_buckets)]
    ):
        bucket_slice = slice(
            *np.searchsorted(
                entry_buckets, [probed_buckets[start], probed_buckets[start] + 1]
            )
        )
        if bucket_slice.stop > bucket_slice.start:
            top_k.offer(
                query_indices[start:end], ids[bucket_slice], vectors[bucket_slice]
            )
    return top_k.columns()


class _TopKAccumulator:
    """Tracks the running top ``k`` candidates for each query in a batch."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._own_ids = ids
        self._vectors = vectors
        self._k = k
        self._scores = np.full((len(ids), k), -np.inf)
        self._ids = np.zeros((len(ids), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        batch_size = max(1, _SCORES_PER_BATCH // len(ids))
        for start in range(0, len(query_indices), batch_size):
            self._merge(query_indices[start : start + batch_size], ids, vectors)

    def columns(self) -> list[np.ndarray]:
        query_indices, ranks = np.nonzero(self._scores > -np.inf)
        return [
            self._own_ids[query_indices],
            self._ids[query_indices, ranks],
            self._scores[query_indices, ranks],
        ]

    def _merge(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Update the top ``k``. Shortlist by matmul, then rescore in a fixed order because matmul rounding varies."""
        query_matrix = self._vectors[query_indices]
        k = self._k
        approx_scores = query_matrix @ vectors.T
        is_not_self = self._own_ids[query_indices, None] != ids
        threshold = self._scores[query_indices, -1]
        if len(ids) > k:
            threshold = np.maximum(
                threshold, np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            )
        tolerance = 1e-11 * np.abs(query_matrix).sum(axis=1) * np.abs(vectors).max()
        rows, columns = np.nonzero(
            (approx_scores >= (threshold - tolerance)[:, None]) & is_not_self
        )
        exact_scores = np.zeros(len(rows))
        for query_component, candidate_component in zip(query_matrix.T, vectors.T):
            exact_scores += query_component[rows] * candidate_component[columns]

        rows = np.concatenate((np.repeat(np.arange(len(query_indices)), k), rows))
        scores = np.append(self._scores[query_indices], exact_scores)
        candidate_ids = np.append(self._ids[query_indices], ids[columns])
        order = np.lexsort((candidate_ids, -scores, rows))
        top_indices = order[
            np.flatnonzero(run_starts(rows[order]))[:, None] + np.arange(k)
        ]
        self._scores[query_indices], self._ids[query_indices] = (
            scores[top_indices],
            candidate_ids[top_indices],
        )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros(len(vectors) * dim)
    matrix[concat_ranges(np.arange(len(vectors)) * dim, np.diff(offsets))] = values
    return matrix.reshape(-1, dim)
