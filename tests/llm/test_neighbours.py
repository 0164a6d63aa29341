from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq

from fleetmart.llm import queries
from fleetmart.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from fleetmart.llm.neighbours import nearest_neighbours
from fleetmart.sources.relations import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")


def verify_and_compute_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that scores, ranks and tie-breaking are exact, then return recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, *row in sorted(result_df.collect()):
        neighbours_by_query[query_id].append(tuple(row))
    assert sorted(neighbours_by_query) == list(query_ids)
    for query_id, rows in neighbours_by_query.items():
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        retrieved_ids = {vec_id for _, vec_id, _ in rows}
        expected_order = (vec_id for vec_id in exact_ranking if vec_id in retrieved_ids)
        assert len(rows) == k and rows == [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(expected_order, 1)
        ]
        hits += len(retrieved_ids & {*exact_ranking[:k]})
    return hits / k / len(query_ids)


def test_query_meets_recall_target(spark, test_data):
    table = pq.read_table(test_data / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    result_df = queries.embedding_neighbours(spark, str(test_data / "sf0.1"))
    assert (
        verify_and_compute_recall(
            result_df,
            np.stack(table["embedding"].to_numpy()),
            range(0, len(table), 20),
            20,
        )
        >= 0.9
    )


def test_recall_holds_beyond_sample_with_skewed_vectors_and_small_cells(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(0, 1e-3, vectors[1::9].shape)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 4 = 0"),
        k=10,
        sample_queries=50,
        cell_numbers=32 * 100,
    )
    assert verify_and_compute_recall(result_df, vectors, range(0, 1500, 4), 10) >= 0.9


def test_query_with_too_few_candidates_probes_more_buckets(spark):
    vectors = np.random.default_rng(1).normal(size=(40, 16)).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert (
        verify_and_compute_recall(
            nearest_neighbours(
                embeddings_df, embeddings_df, k=12, recall=0.05, tables=1
            ),
            vectors,
            range(40),
            12,
        )
        > 0
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (0, [5.0, 0.0]),
        (2, [3.0]),
        (1, [1.0, 1.0]),
        (3, [-1.0, 0.0, 4.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        *enumerate([None, [], [0.0, -0.0], [1.0, None], [nan]], 20),
        (40, [1.0, -inf]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, valid_rows + invalid_rows),
        "query_id",
        "copy",
        "buckets",
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    for embeddings_df in (
        make_embeddings_df(spark, []),
        make_embeddings_df(spark, [(0, [1.0])]),
    ):
        assert nearest_neighbours(embeddings_df, embeddings_df).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / np.sqrt(8)
    )


def test_probe_sequence_starts_at_assigned_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash(5, tables=2, bits=7)
    vectors = np.random.default_rng(0).normal(size=(30, 5))
    probe_order = hasher.probe(vectors, 1, hasher.buckets)
    assert (probe_order[:, 0] == hasher.assign(vectors * 7)[:, 1]).all()
    assert (np.sort(probe_order) == np.arange(hasher.buckets)).all()
    assert (hasher.probe(vectors, 1, 9) == probe_order[:, :9]).all()
