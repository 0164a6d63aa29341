"""Helpers for joining per-document results back to a corpus whose ids may be null or duplicated.

The join key is ``doc_id`` plus ``text_key``. The latter is only used to distinguish rows that
share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from fleetmart.llm.tasks import unused_column_name, stage


def row_key() -> list[Column]:
    """Return the ``doc_id`` and ``text_key`` expressions that form a document's join key."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_key"),
    ]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_sort_key(*leading_cols: Column) -> Column:
    """Build a struct that sorts by ``leading_cols``, then ``doc_id`` (nulls last), ``text_key`` and ``row``."""
    return struct(
        *leading_cols, isnull("doc_id").alias("unnamed"), "doc_id", "text_key", "row"
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, result_col: str, how: str
) -> DataFrame:
    """Join documents to their results, which are packed into the struct column ``result_col``."""
    doc_id, text_key = row_key()
    join_condition = doc_id.eqNullSafe(col(result_col)["doc_id"]) & (
        text_key == col(result_col)["text_key"]
    )
    return documents.join(
        results.select(struct("*").alias(result_col)), join_condition, how
    )


def filter_kept_documents(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``. If any row is dropped, at most one with the same id and text remains."""
    affected_keys = stage(
        results.groupBy("doc_id", "text_key")
        .agg(bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays"))
        .filter(~col("all_stay"))
    )
    result_col = unused_column_name(documents)
    unaffected = join_document_results(
        documents, affected_keys, result_col, "left_anti"
    )
    dedup_keys = affected_keys.filter("one_stays")
    if dedup_keys.isEmpty():
        return unaffected
    duplicates = join_document_results(
        documents, dedup_keys, result_col, "left_semi"
    ).select(*row_key(), struct("*").alias("whole"))
    deduplicated = duplicates.groupBy("doc_id", "text_key").agg(
        min_by("whole", to_json("whole")).alias("whole")
    )
    return unaffected.union(deduplicated.select("whole.*"))
