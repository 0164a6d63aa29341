import random
from collections import Counter

import pytest

from fleetmart.errors import ValidationError
from fleetmart.llm import queries
from fleetmart.llm.substring_dedup import remove_repeated_windows, repeated_passages
from tests.comparison import assert_same_table, collect_row_counts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    doc_id_sort_key,
    make_random_text,
    sha256,
    with_conflicting_columns,
    split_words,
)


def reference_substring_dedup(texts: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, word count, removed word count and deduplicated text for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(texts), key=lambda row: doc_id_sort_key(row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, text] = doc_id, len(words), len(removed), kept_text
    return [results[row] for row in texts]


def test_query_matches_reference_on_edge_cases(spark, corpus, corpus_dir):
    expected = reference_substring_dedup(
        [(row["doc_id"], row["text"]) for row in corpus], 20
    )
    assert sum(n_removed for _, _, n_removed, _ in expected) > 40_000
    digests = Counter((*row[:3], sha256(row[3])) for row in expected)
    assert collect_row_counts(queries.substring_dedup(spark, corpus_dir)) == digests


def test_query_matches_reference_sql(spark, test_data, stated):
    input_dir = str(test_data / "sf0.001")
    assert_same_table(
        queries.substring_dedup(spark, input_dir).toArrow(),
        stated("substring_dedup", input_dir),
    )


@pytest.mark.parametrize(("window", "first_length"), [(11, 2), (1, 1)])
def test_removes_random_duplicates_across_blocks(spark, window, first_length):
    rng = random.Random(window)
    vocabulary = ["abcdefgh", "abcdefgh\x00"]
    texts = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(60))))
        for doc_id in range(80, 0, -1)
    ]
    result = remove_repeated_windows(
        make_documents_df(spark, texts), window, first_length, block_bytes=2000
    )
    assert collect_row_counts(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == Counter(reference_substring_dedup(texts, window))


def test_removes_twenty_word_duplicates_but_not_nineteen(spark):
    twenty_words = make_random_text(1, 20)
    nineteen_words = make_random_text(2, 19)
    df = make_documents_df(
        spark,
        [
            (1, f"{twenty_words} A {nineteen_words}"),
            (2, f"B C {twenty_words} D {nineteen_words}"),
        ],
    )
    first, second = (
        remove_repeated_windows(with_conflicting_columns(df, "removed", "n_words"))
        .orderBy("doc_id")
        .collect()
    )
    assert (first.removed, second.removed, second.kept_text) == (
        [],
        [(2, 22)],
        f"B C D {nineteen_words}",
    )
    assert {second[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_window_length_doubles_until_no_candidates_remain(spark):
    shared_text = make_random_text(1, 45)
    result = repeated_passages(
        make_documents_df(
            spark,
            [(1, f"A {shared_text} B"), (2, shared_text), (3, make_random_text(2, 90))],
        ),
        first_length=10,
    )
    expected = [
        (length, doc_id, start, shared_text)
        for length in (10, 20, 40)
        for doc_id, start in ((1, 1), (2, 0))
    ]
    assert collect_row_counts(result) == Counter(expected)


@pytest.mark.parametrize(
    "texts", [[], [(1, None)], [(1, "too short"), (2, make_random_text(1, 30))]]
)
def test_handles_corpora_without_duplicates(spark, texts):
    result = remove_repeated_windows(make_documents_df(spark, texts))
    assert collect_row_counts(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == Counter(reference_substring_dedup(texts, 20))


@pytest.mark.parametrize("operator", [remove_repeated_windows, repeated_passages])
def test_rejects_zero_length_window(spark, operator):
    with pytest.raises(ValidationError):
        operator(make_documents_df(spark, [(1, "a a a")]), first_length=0)
