import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from fleetmart.errors import ValidationError
from fleetmart.llm import minhash, queries
from fleetmart.llm.components import connected_components
from fleetmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from fleetmart.sources.folders import Folder
from fleetmart.sources.relations import create_small_dataframe
from fleetmart.sources.workspace import get_checkpoint_dir
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    make_documents_df,
    doc_id_sort_key,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_jaccard_clusters(documents: list[tuple]) -> Counter:
    ids, shingle_sets = zip(
        *(
            (doc_id, shingles(text))
            for doc_id, text in sorted(
                documents, key=lambda row: doc_id_sort_key(row[0])
            )
        )
    )
    degrees, cluster_labels = Counter(), list(range(len(ids)))
    for left, right in combinations(range(len(ids)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update((left, right))
            min_label, max_label = sorted((cluster_labels[left], cluster_labels[right]))
            cluster_labels = [
                min_label if label == max_label else label for label in cluster_labels
            ]
    return Counter(
        (ids[node], ids[root], degrees[node], cluster_labels.count(root), node == root)
        for node, root in enumerate(cluster_labels)
    )


def test_query_matches_brute_force_on_edge_cases(spark, corpus, corpus_dir):
    expected = reference_jaccard_clusters(
        [(row["doc_id"], row["text"]) for row in corpus]
    )
    assert (
        collect_row_counts(queries.near_duplicate_classes(spark, corpus_dir))
        == expected
    )


def test_tiled_buckets_count_each_edge_exactly_once(spark):
    rng = random.Random(0)
    base_words = split_words(make_random_text(1, 130))
    chain_words = split_words(make_random_text(2, 400))
    edited_texts = [
        " ".join(
            word if rng.random() > 0.012 else make_random_text(seed, 1)
            for word in base_words
        )
        for seed in range(120)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)
    ]
    boilerplate_texts = [
        f"{make_random_text(3, 60)} {make_random_text(seed, rng.randrange(30))}"
        for seed in range(100, 160)
    ]
    texts = edited_texts + chain_texts + boilerplate_texts
    rng.shuffle(texts)
    result_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)).repartition(3), tile_nodes=16
    )
    assert collect_row_counts(result_df.drop("text_key")) == reference_jaccard_clusters(
        [*enumerate(texts)]
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = split_words(make_random_text(1, 104))
    other_words = split_words(make_random_text(2, 105))
    word_lists = [
        words,
        words[:84],
        other_words,
        other_words[:84],
        ["a", "b"],
        ["a", "b"],
        ["a"],
        [],
        [],
    ]
    input_df = with_conflicting_columns(
        make_documents_df(
            spark, [*enumerate(map(" ".join, word_lists)), (0, " ".join(words))]
        )
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        2,
        3,
        4,
        6,
        7,
        8,
    ]


def test_only_result_remains_in_checkpoint_dir(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.paths("intermediate-*"))
    result_df = cluster_near_duplicates(
        make_documents_df(
            spark,
            enumerate(
                [
                    make_random_text(1, 100),
                    make_random_text(1, 99),
                    make_random_text(2, 100),
                ]
            ),
        )
    )
    assert len(set(checkpoint_dir.paths("intermediate-*")) - paths_before) == 1
    assert collect_row_counts(result_df, "doc_id", "class_id") == Counter(
        [(0, 0), (1, 0), (2, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0, 1.5, 0.05])
def test_rejects_unsupported_thresholds(spark, threshold):
    with pytest.raises(ValidationError):
        cluster_near_duplicates(make_documents_df(spark, []), threshold)


def test_min_required_matches_agrees_with_posterior():
    similarity = np.linspace(0, 1, 200_001)
    min_matches = minhash.min_required_matches(Fraction(4, 5), 1e-4, 64)

    def posterior_probability(matches: int) -> float:
        density = similarity**matches * (1 - similarity) ** (64 - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    assert (
        posterior_probability(min_matches - 1)
        < 1e-4
        <= posterior_probability(min_matches)
    )


def test_pruning_drops_dissimilar_pair_and_keeps_similar_pair():
    words = split_words(make_random_text(1, 400))
    texts = pa.array(map(" ".join, (words, words[:380], words[:100])))
    signatures = minhash.minhash_signatures(minhash.shingle_sets(texts, 5), 32)
    min_matches = [
        minhash.min_required_matches(Fraction(4, 5), 1e-7, num_hashes)
        for num_hashes in (32, 64, 96, 128)
    ]
    left, right = minhash.filter_candidate_pairs(
        signatures, np.zeros(3, int), np.array([0, 0]), np.array([1, 2]), min_matches
    )
    assert [*zip(left, right)] == [(0, 1)]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges_df = create_small_dataframe(
        spark,
        [*pairwise(path), *((199, leaf) for leaf in range(100, 130)), (7, 7)],
        "a long, b long",
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 130), 199)
    ]
    assert collect_row_counts(connected_components(edges_df)) == Counter(expected)
