import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmart.errors import ValidationError
from fleetmart.llm import queries
from fleetmart.llm.digest_array import NOT_FOUND, search_segment
from fleetmart.llm.url_filter import UrlRules, apply_url_rules
from fleetmart.sources.relations import create_small_dataframe
from tests.comparison import assert_same_table, collect_row_counts
from tests.llm.corpus import with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
# Synthetic URLs mapped to their expected host, path, rule and verdict.
URL_EDGE_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?next=/en/": ("example.net", "", None, "allow"),
    "HTTP://WWW.Example.NET/en/a#b?c": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "://É.org/fr/\n?u=http://a.net/": ("É.org", "/fr/\n", "org/fr/", "allow"),
    f"x://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
}


def test_query_matches_reference_sql_and_handles_url_edge_cases(
    spark, test_data, tmp_path, stated
):
    pages = pq.read_table(
        test_data / "sf0.01" / "pages.parquet", columns=["page_id", "url"]
    )
    edge_cases = pa.table(
        {"page_id": [None] * 2 * len(URL_EDGE_CASES), "url": [*URL_EDGE_CASES] * 2},
        pages.schema,
    )
    pq.write_table(pa.concat_tables([pages, edge_cases]), tmp_path / "pages.parquet")
    result = queries.url_verdicts(spark, str(tmp_path))
    assert_same_table(result.toArrow(), stated("url_verdicts", tmp_path))
    assert collect_row_counts(
        result.filter("page_id IS NULL").drop("page_id")
    ) == Counter([*URL_EDGE_CASES.values()] * 2)


def test_multi_segment_rule_index_matches_reference(spark):
    rng = random.Random(0)

    def make_host_and_path(label_counts: range, path_lengths: range) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.choice(label_counts)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.choice(path_lengths)))

    rules = {
        make_host_and_path(range(2, 4), range(4)): rng.choice(["allow", "block"])
        for _ in range(300)
    }
    url_parts = [make_host_and_path(range(1, 6), range(6)) for _ in range(500)]

    def reference_apply_rules(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "block"),
        )

    index = UrlRules.build(
        create_small_dataframe(
            spark, [(*rule, rules[rule]) for rule in rules], RULES_SCHEMA
        ),
        segment_bytes=1500,
    )
    pages = with_conflicting_columns(
        create_small_dataframe(
            spark, [(f"x://{host}{path}",) for host, path in url_parts], "url string"
        ),
        "host",
    )
    assert len(index.blocked.files) > 2
    result = apply_url_rules(pages, index, default="block")
    assert collect_row_counts(result, "host", "path", "rule", "verdict") == Counter(
        reference_apply_rules(*parts) for parts in url_parts
    )


def test_hash_collisions_are_resolved_by_key():
    # Synthetic digests chosen to force a collision.
    segment = pa.record_batch(
        {
            "digest": [-3, 7, 7, 7],
            "key": list("abcd"),
            "flag": [True, True, False, True],
        }
    )
    result = search_segment(
        segment, np.array([7, 7, 7, -3, 9, -9]), pa.array(list("dcaadd"))
    )
    assert result.tolist() == [1, 0, NOT_FOUND, 1, NOT_FOUND, NOT_FOUND]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([], (None, "allow")),
        ([("A", None, "allow"), ("a", "/", "block")], ("a/", "block")),
    ],
)
def test_handles_empty_rules_conflicting_rules_and_empty_input(spark, rules, expected):
    index = UrlRules.build(create_small_dataframe(spark, rules, RULES_SCHEMA))
    pages = create_small_dataframe(spark, [("x://a/",)], "url string")
    assert apply_url_rules(pages, index).select("rule", "verdict").collect() == [
        expected
    ]
    assert apply_url_rules(pages.limit(0), index).collect() == []


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a/b", "/", "block"),
        ("a", "/", "maybe"),
        ("a" * 99, "/", "block"),
    ],
)
def test_rejects_invalid_rules_and_oversized_rule_lists(spark, rule):
    with pytest.raises(ValidationError):
        UrlRules.build(
            create_small_dataframe(spark, [rule], RULES_SCHEMA), max_bytes=100
        )
