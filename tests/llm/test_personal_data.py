"""PII detection tests. All addresses, numbers and accounts are synthetic or published test values."""

import random
import re
from collections import Counter

from fleetmart.llm import queries
from fleetmart.llm.personal_data import find_personal_data
from tests.comparison import collect_row_counts
from tests.llm.corpus import make_documents_df, sha256, with_conflicting_columns


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    digits = extract_digits(match)
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def by_hand(text: str | None) -> list[tuple]:
    if not re.search("[@0-9]", text or ""):
        return []
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, *texts: str | None) -> list[list]:
    input_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "spans"
    )
    return [
        row.spans
        for row in find_personal_data(input_df)
        .select("doc_id", "spans")
        .orderBy("doc_id")
        .collect()
    ]


def test_query_matches_reference_patterns_on_edge_cases(spark, corpus, corpus_dir):
    def build_expected_row(row: dict) -> tuple:
        spans = by_hand(row["text"])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = Counter(kind for kind, *_ in spans)
        return (
            row["doc_id"],
            *(counts[kind] for kind in REFERENCE_PII_RULES),
            sha256(serialized_spans),
            serialized_spans,
        )

    assert any(by_hand(row["text"]) for row in corpus)
    assert collect_row_counts(
        queries.personal_data_spans(spark, corpus_dir)
    ) == Counter(map(build_expected_row, corpus))


def test_linear_time_patterns_agree_with_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"a@..+-_ (09😀é\n\x01\x02٣$",
        "b.c",
        "x@y.z",
        "1.2.",
        "255",
        "256",
        "0000000000001",
        "4111 1111 1111 1111",
        "378282246310005",
        "+1 555 010",
        "10.0.0.1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    detected_spans = [
        [span[:3] for span in spans if span.kind in REFERENCE_PII_RULES]
        for spans in collect_pii_spans(spark, *texts)
    ]
    assert {kind for spans in detected_spans for kind, *_ in spans} == set(
        REFERENCE_PII_RULES
    )
    assert detected_spans == [*map(by_hand, texts)]


def test_iban_requires_valid_checksum(spark):
    spaced_spans, compact_spans, bad_checksum_spans = collect_pii_spans(
        spark,
        "to GB82 WEST 1234 5698 7654 32 now",
        "DE89370400440532013000.",
        "GB82 WEST 1234 5698 7654 33",
    )
    assert ("iban", 3, 30) in [span[:3] for span in spaced_spans]
    assert ("iban", 0, 22) in [span[:3] for span in compact_spans]
    assert "iban" not in [span.kind for span in bad_checksum_spans]


def test_iban_span_ends_at_country_specific_length(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES91 2100 0418 4502 0005 1332",
        "MU17 BOMM 0101 1010 3030 0200 000M UR",
    ]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in ("", " BANK", " 250 EUR", " 2024", f" {iban}")
    ]
    for (iban, suffix), spans in zip(
        cases, collect_pii_spans(spark, *map("".join, cases))
    ):
        detected_ibans = [
            (iban + suffix)[span.start : span.end]
            for span in spans
            if span.kind == "iban"
        ]
        assert detected_ibans == [iban] * (1 + (iban in suffix))


def test_context_adjusts_scores_and_is_required_only_for_ambiguous_types(spark):
    (boosted,), (baseline,), (penalized,), *other_spans = collect_pii_spans(
        spark,
        "client IP: 10.1.2.3",
        "at 10.1.2.3",
        "10.1.2.3 (release)",
        "SSN 123-45-6789",
        "see 123-45-6789",
        "SSN 000-45-6789",
        "call (555) 010-9999",
        "call +1 (555) 010-9999",
    )
    assert boosted.score > baseline.score > 0.5 > penalized.score
    assert [[span.kind for span in spans] for spans in other_spans] == [
        ["ssn"],
        [],
        [],
        ["local_phone"],
        ["phone"],
    ]


def test_handles_long_repetitive_texts_and_many_matches(spark):
    repetitive_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "a@b" + ".c" * 100_000,
    ]
    *empty_results, (long_email_span,), email_spans = collect_pii_spans(
        spark, None, "", *repetitive_texts, "é a@b.cd " * 20_000
    )
    assert not any(empty_results) and long_email_span[:3] == ("email", 0, 200_003)
    assert [span[1:3] for span in email_spans] == [
        (9 * index + 2, 9 * index + 8) for index in range(20_000)
    ]


def test_plan_has_no_shuffle_or_python_udfs(spark, corpus_dir):
    plan = (
        queries.personal_data_spans(spark, corpus_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
