from collections import Counter

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleetmart.llm import queries
from tests.comparison import collect_row_counts
from tests.llm import test_exact_dedup, test_jaccard_join
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tokenizer_dir, tmp_path
):
    docs_df = input_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    rows_by_stage = [collect_row_counts(docs_df, "doc_id", "text")]
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, run_stage in filter_stages:
        run_stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        rows_by_stage.append(collect_row_counts(docs_df, "doc_id", "text"))
    input_rows, language_filtered, exact_deduped, near_deduped, mixed = rows_by_stage

    def count_doc_ids(rows: Counter) -> Counter:
        return Counter(row[0] for row in rows.elements())

    assert language_filtered <= input_rows and all(
        any(map(str.isalpha, text)) for _, text in language_filtered
    )
    assert language_filtered.total() >= input_rows.total() - 10
    duplicate_groups = test_exact_dedup.reference_exact_dedup(
        [*language_filtered.elements()]
    )
    assert count_doc_ids(exact_deduped) == Counter(
        row[0] for row in duplicate_groups.elements() if row[3]
    )
    assert count_doc_ids(near_deduped) == Counter(
        row[0]
        for row in test_jaccard_join.reference_jaccard_clusters(
            [*exact_deduped]
        ).elements()
        if row[4]
    )
    assert near_deduped < exact_deduped < language_filtered
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2, 3}

    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_TOKENIZER)
    )
    expected = Counter(
        (doc_id, *reference_tokenizer.encode(text, add_eos=True))
        for doc_id, text in mixed.elements()
    )
    for result_df in (
        encode(spark, docs_df, corpus_dir),
        corpus_pipeline.run(spark, corpus_dir),
    ):
        assert (
            Counter((row.doc_id, *row.ids) for row in result_df.collect()) == expected
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
