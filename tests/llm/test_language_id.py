import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmart.llm import queries
from fleetmart.llm.gru import ByteGru, Windows
from fleetmart.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

LATIN_TO_GREEK = str.maketrans("aehinorst", "αεηινορστ")
# Two synthetic languages, one of them a minority class.
LABELLED_DOCUMENTS = [
    (seed, make_random_text(seed, 40), "la") for seed in range(60)
] + [(99, make_random_text(99, 300).translate(LATIN_TO_GREEK), "gr")]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, LABELLED_DOCUMENTS), "draw"),
        sample_documents=20,
        steps=60,
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, test_data, tmp_path
):
    table = pq.read_table(test_data / "sf0.01" / "documents.parquet")
    rows = table.to_pylist()
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "secret"} if row["doc_id"] in held_out_labels else row
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_rows, table.schema), tmp_path / "documents.parquet"
    )
    predictions = queries.language_predictions(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == set(
        held_out_labels
    ) and len(predictions) == len(rows)
    assert all(row.lang_pred != "secret" and 0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )


def test_query_handles_edge_cases(spark, corpus, corpus_dir):
    predictions = queries.language_predictions(spark, corpus_dir).collect()
    assert len(predictions) == len(corpus) and not any(
        row.held_out for row in predictions if row.doc_id is None
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {
        (row["doc_id"], 0)
        for row in corpus
        if not any(map(str.isalpha, row["text"] or ""))
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 4, rng))
    )
    windows = Windows(rng.integers(0, 5, 60).astype(np.uint8), np.array([0, 7, 60]), 10)
    symbols = windows.symbols(slice(None))
    labels = rng.integers(0, 3, len(windows.owners))
    for weights, gradient in zip(
        network, network.loss_and_gradients(symbols, labels)[1]
    ):
        for index in rng.choice(np.flatnonzero(gradient), 12):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                weights.flat[index] += step
                losses.append(network.loss_and_gradients(symbols, labels)[0])
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                gradient.flat[index], rel=1e-4, abs=1e-8
            )


def test_labels_every_byte_and_mean_pools_over_full_text(spark, model):
    latin_text = make_random_text(200, 300)
    greek_text = make_random_text(201, 30_000).translate(LATIN_TO_GREEK)
    byte_probabilities = model.network.label_bytes((latin_text + greek_text).encode())
    labels = np.array(model.languages)[byte_probabilities.argmax(axis=1)]
    assert (
        np.mean(labels[: len(latin_text)] == "la") > 0.98
        and np.mean(labels[len(latin_text) :] == "gr") > 0.98
    )
    (row,) = identify_languages(
        make_documents_df(spark, [(1, latin_text + greek_text)]), model
    ).collect()
    assert row.lang_pred == "gr"
    assert row.lang_probabilities == pytest.approx(
        dict(zip(model.languages, byte_probabilities.mean(0, float))), rel=1e-4
    )


def test_training_is_independent_of_row_order(spark, model):
    retrained_model = fit_language_model(
        make_documents_df(spark, LABELLED_DOCUMENTS[::-1]).repartition(3),
        sample_documents=20,
        steps=60,
    )
    assert retrained_model.languages == ("gr", "la") and all(
        map(np.array_equal, retrained_model.network, model.network)
    )


def test_filter_drops_non_alphabetic_and_low_confidence_texts(spark, model):
    mixed_text = f"{make_random_text(1, 190)} {make_random_text(2, 100).translate(LATIN_TO_GREEK)}"
    input_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                (1, make_random_text(70, 9)),
                (1, make_random_text(70, 9)),
                (2, None),
                (3, "1 2"),
                (4, mixed_text),
            ],
        )
    )
    assert filter_by_language_score(input_df, model).columns == input_df.columns
    assert collect_row_counts(
        filter_by_language_score(input_df, model), "doc_id", "score"
    ) == {(1, "mine"): 2, (4, "mine"): 1}
    assert collect_row_counts(
        filter_by_language_score(input_df, model, min_score=0.8), "doc_id"
    ) == {(1,): 2}


def test_handles_no_usable_training_data(spark):
    input_df = make_documents_df(spark, [(1, "words", None), (2, "42", "en")])
    empty_model = fit_language_model(input_df)
    assert collect_row_counts(
        identify_languages(input_df, empty_model), "lang_pred", "score"
    ) == {("und", 0.0): 2}
    assert collect_row_counts(
        filter_by_language_score(input_df, empty_model), "doc_id"
    ) == {(1,): 1}
    assert (
        identify_languages(
            make_documents_df(spark, []),
            fit_language_model(make_documents_df(spark, [])),
        ).collect()
        == []
    )
