import random
from collections import Counter, defaultdict

from fleetmart.llm import queries
from fleetmart.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.comparison import assert_same_table, collect_row_counts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    doc_id_sort_key,
    sha256,
    with_conflicting_columns,
    split_words,
)


def reference_exact_dedup(documents: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        documents, key=lambda row: (-len(row[1] or ""), doc_id_sort_key(row[0]))
    ):
        groups["".join(split_words(text))].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(normalized_text))
        for normalized_text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def test_query_matches_brute_force_on_edge_cases(spark, corpus, corpus_dir):
    assert collect_row_counts(
        queries.exact_dedup(spark, corpus_dir)
    ) == reference_exact_dedup([(row["doc_id"], row["text"]) for row in corpus])


def test_query_matches_reference_sql(spark, test_data, stated):
    input_dir = str(test_data / "sf0.001")
    assert_same_table(
        queries.exact_dedup(spark, input_dir).toArrow(),
        stated("exact_dedup", input_dir),
    )


def test_distinct_texts_with_same_blocks_are_not_duplicates(spark):
    rng = random.Random(0)
    documents = [
        (doc_id, "".join(rng.choices("aé ", k=rng.randrange(9))))
        for doc_id in range(600)
    ]
    result_df = exact_duplicates(
        make_documents_df(spark, documents).repartition(3), block_bytes=2
    )
    assert collect_row_counts(result_df.drop("text_key")) == reference_exact_dedup(
        documents
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "ab", "en"),
        (2, "ab", "de"),
        (3, "ab"),
        (None, "c d"),
        (1, "cd"),
        (5, None),
        (4, ""),
        (6, "AB"),
    ]
    input_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "lang") == Counter(
        [(2, "ab", "de"), (None, "c d", None), (4, "", None), (6, "AB", None)]
    )
    assert {
        row[name] for row in deduplicated_df.collect() for name in CONFLICTING_COLUMNS
    } == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []
