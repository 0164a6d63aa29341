import sys
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from fleetmart.errors import ValidationError
from fleetmart.llm import queries, token_counts
from fleetmart.llm.token_counts import (
    WordBpe,
    count_tokens,
    longest_prefix_within_budget,
)
from tests.comparison import collect_row_counts
from tests.llm.corpus import (
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aelrstvmdTÉßΣİ日😀1²!.<|>' \n \xa0\x1c\x00Å한",
    "'re",
    "'LL",
    "the",
    "ing",
    "aaaa",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "\N{ANGSTROM SIGN}",
    "\N{DEVANAGARI LETTER QA}",
]
COMBINING_FRAGMENTS = [
    *"\u0338\u0323\u0301\u0344\u093e\u093c\u1161\u11a8",
    "\u1100",
    "क",
    "=",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> WordBpe:
    return WordBpe(tokenizer_dir / queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoded_length(tokenizer_dir):
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_dir / queries.WORD_TOKENIZER)
    )
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


def texts_strategy(fragments: list[str]):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )


def test_query_matches_reference_tokenizer_on_edge_cases(
    spark, corpus, corpus_dir, encoded_length
):
    counts = [
        (row["doc_id"], len((row["text"] or "").encode()), encoded_length(row["text"]))
        for row in corpus
    ]
    result = queries.token_counts(spark, corpus_dir)
    assert collect_row_counts(result.drop("fitting_chars")) == Counter(
        (*row, row[2] > 2048) for row in counts
    )


@settings(max_examples=300, deadline=None)
@given(texts=texts_strategy(FRAGMENTS))
def test_prefix_counts_match_encoded_lengths(tokenizer, encoded_length, texts):
    for text, counts in zip(texts, tokenizer.prefix_counts(texts), strict=True):
        assert counts.tolist() == [
            encoded_length(text[:end]) for end in range(len(text) + 1)
        ]


@settings(max_examples=300, deadline=None)
@given(texts=texts_strategy(FRAGMENTS + COMBINING_FRAGMENTS * 2))
def test_prefix_counts_are_exact_at_combining_sequence_boundaries(
    tokenizer, encoded_length, texts
):
    for text, counts in zip(texts, tokenizer.prefix_counts(texts), strict=True):
        ends = [
            end
            for end in range(len(text) + 1)
            if text[end : end + 1] not in COMBINING_FRAGMENTS
        ]
        assert counts[ends].tolist() == [encoded_length(text[:end]) for end in ends]


@pytest.mark.parametrize(
    "word",
    ["a" * 300, make_random_text(1, 60).replace(" ", ""), "日本語" * 40, "!?" * 150],
)
def test_prefix_counts_are_exact_for_long_words(tokenizer, encoded_length, word):
    assert tokenizer.prefix_counts([word])[0].tolist() == [
        encoded_length(word[:end]) for end in range(len(word) + 1)
    ]


def test_chunking_does_not_change_prefix_counts(tokenizer, monkeypatch):
    text = f"{make_random_text(1, 200)} \u0301e\u0301 <|endoftext|>we're " * 3
    (expected,) = tokenizer.prefix_counts([text])
    monkeypatch.setattr(token_counts, "_CHARS_AT_ONCE", 1)
    assert tokenizer.prefix_counts([text])[0].tolist() == expected.tolist()


def test_counts_match_reference_across_unicode_planes(tokenizer, encoded_length):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC80),
        *range(0xF900, 0x12000),
        *range(0x12000, sys.maxunicode, 997),
    ]
    texts = [
        "".join(map(chr, code_points[start : start + 16]))
        for start in range(0, len(code_points), 16)
    ]
    assert [counts[-1] for counts in tokenizer.prefix_counts(texts)] == [
        *map(encoded_length, texts)
    ]


def test_longest_prefix_within_budget_uses_stored_counts(
    spark, tokenizer, encoded_length
):
    text = "Internationalization isn't straightforward, apparently."
    df = with_conflicting_columns(
        make_documents_df(spark, [(1, text), (2, None)]), "n_tokens"
    )
    counts_df = count_tokens(df, tokenizer, budget=3, with_prefixes=True)
    expected_lengths = [
        max(end for end in range(len(text) + 1) if encoded_length(text[:end]) <= budget)
        for budget in (3, 0, 6, 99)
    ]
    result = counts_df.select(
        "fitting_chars",
        *(
            longest_prefix_within_budget(col("prefix_tokens"), budget)
            for budget in (0, 6, 99)
        ),
    )
    assert sorted(map(list, result.collect())) == [[0, 0, 0, 0], expected_lengths]
    assert count_tokens(make_documents_df(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValidationError):
        WordBpe(tokenizer_dir / "byte_bpe_50k.json")
