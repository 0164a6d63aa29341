"""Synthetic documents for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "name",
    "text_key",
    "whole",
    "kept",
    "score",
    "node",
    "block",
    "start",
    "rank",
    "_",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def doc_id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


def make_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aehinorst", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def make_document_rows(records: Iterable[tuple]) -> list[dict]:
    """Build document rows from ``(doc_id, text, ...)`` tuples, filling missing columns with nulls."""
    return [
        dict.fromkeys(DOCUMENT_SCHEMA.names) | dict(zip(DOCUMENT_SCHEMA.names, values))
        for values in records
    ]


def make_documents_df(spark, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(make_document_rows(records), DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def make_edge_case_documents() -> list[dict]:
    duplicate_text = make_random_text(1, 60)
    long_text = make_random_text(2, 40_000)
    return make_document_rows(
        [
            (9001, None, "en", "src1"),
            (9002, "", None, None),
            (9003, " \t\n\v\f\r ", "de", "blank"),
            (9004, duplicate_text, "en", "src2"),
            (9004, duplicate_text, "en", "src2"),
            (9004, make_random_text(3, 50), "en", "src3"),
            (None, duplicate_text.replace(" ", "\n "), None, "Zed"),
            (None, make_random_text(4, 30), "en", "éclair"),
            (None, None, None, None),
            (-5, long_text, "en", "src4"),
            (9005, f"{long_text} and one more", "en", None),
            (9006, "ha " * 70, "en", "src5"),
            (9007, "12345 67 -- 8.9", "fr", "src5"),
            (9008, "naïve café\xa0\x1c\x85 😀 日本語 \x00 ▁ x", "fr", "src6"),
            (2**62, "x" * 30_000, None, "src6"),
        ]
    )
