import re
from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import ceil, floor

import pytest

from fleetmart.llm import queries
from fleetmart.llm.mixing import build_mix_plan, mix_sources, with_copy_counts
from tests.comparison import collect_row_counts
from tests.llm.corpus import make_documents_df, with_conflicting_columns, split_words


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sizes if source not in capped
        ]
        targets = {
            source: Fraction(
                remaining_budget * weights[source], sum(map(weights.get, uncapped))
            )
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_query_handles_edge_cases(spark, corpus, corpus_dir):
    sizes = Counter()
    for row in corpus:
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_targets(sizes)
    result_df = queries.source_mix(spark, corpus_dir)
    assert collect_row_counts(result_df, "doc_id", "size") == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in corpus
    )
    for row in result_df.collect():
        rate = Fraction(targets[row.source], sizes[row.source] or 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source], rel=1e-12),
        )
        assert (
            row.taken in (floor(rate) * row.size, ceil(rate) * row.size)
            and row.taken <= 3 * row.size
        )
    assert not re.search(
        "Python|Arrow|hashpartitioning",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_mix_approximates_targets_and_is_independent_of_partitioning(spark):
    source_counts = {"a": 100, "b": 2000, "Z": 9000, "～": 900, "😀": 600, None: 3000}
    rows = [
        (doc_id, "one two", None, source)
        for doc_id, source in enumerate(Counter(source_counts).elements())
    ]
    input_df = make_documents_df(spark, rows)
    mixed_rows = collect_row_counts(
        mix_sources(input_df, build_mix_plan(input_df)), "source", "doc_id"
    )
    sampled_counts = Counter(source for source, _ in mixed_rows.elements())
    for source, target in reference_targets(source_counts).items():
        assert sampled_counts[source] == pytest.approx(target, rel=0.06)
    shuffled_df = make_documents_df(spark, rows[::-1]).repartition(5)
    assert (
        collect_row_counts(
            mix_sources(shuffled_df, build_mix_plan(shuffled_df)), "source", "doc_id"
        )
        == mixed_rows
    )


def test_single_seed_sampling_is_unbiased_and_more_seeds_never_increase_error(spark):
    input_df = make_documents_df(
        spark,
        [
            (doc_id, "word " * (1 + doc_id % 7), None, f"source {doc_id % 90}")
            for doc_id in range(2700)
        ],
    )
    single_seed_pdf, multi_seed_pdf = (
        with_copy_counts(input_df, build_mix_plan(input_df, seeds=seeds)).toPandas()
        for seeds in ([0], range(16))
    )
    rates = single_seed_pdf.target / single_seed_pdf.source_size
    assert (
        abs((single_seed_pdf.copies - rates).sum())
        < 4 * (rates % 1 * (1 - rates % 1)).sum() ** 0.5
    )

    def relative_errors(pdf):
        return (
            (pdf["size"] * pdf.copies / pdf.target).groupby(pdf.source).sum() - 1
        ).abs()

    assert (
        relative_errors(multi_seed_pdf) <= relative_errors(single_seed_pdf) + 1e-12
    ).all() and relative_errors(multi_seed_pdf).max() < 0.15 < relative_errors(
        single_seed_pdf
    ).max()


def test_upsampling_preserves_columns(spark):
    rows = [(1, "a b", "en", "s"), (1, "a b", "en", "s"), (None, None, None, "s")]
    input_df = with_conflicting_columns(make_documents_df(spark, rows), "copies")
    mixed_df = mix_sources(input_df, build_mix_plan(input_df, share=10))
    assert mixed_df.columns == input_df.columns
    assert Counter(mixed_df.collect()) == Counter(input_df.collect() * 3)


@pytest.mark.parametrize("rows", [[], [(1, " ", None, "blank")]])
def test_empty_or_blank_input_yields_no_copies(spark, rows):
    input_df = make_documents_df(spark, rows)
    assert collect_row_counts(
        with_copy_counts(input_df, build_mix_plan(input_df)), "target", "copies"
    ) == Counter([(0.0, 0)] * len(rows))
