"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the session, the previous stage's full output, and the data directory.
All but the last preserve the input columns. See the operators' docstrings for how nulls,
empty texts and duplicate rows are handled; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmart.llm.exact_dedup import drop_exact_duplicates
from fleetmart.llm.jaccard_join import drop_near_duplicates
from fleetmart.llm.language_id import fit_language_model, filter_by_language_score
from fleetmart.llm.mixing import build_mix_plan, mix_sources
from fleetmart.llm.piece_encoding import encode_pieces
from fleetmart.llm.queries import piece_digests, load_piece_model
from fleetmart.llm.tasks import stage
from fleetmart.sources.relations import read_table
from fleetmart.sources.workspace import release_materialized, releasing_intermediates


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, then drop null texts and those in no known language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its weight. Copies keep their id."""
    return mix_sources(docs, build_mix_plan(docs))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids ending in the end token, with digests of the ids and the decoded text."""
    encoded = encode_pieces(docs, load_piece_model(), add_end=True, with_decoded=True)
    return encoded.select("doc_id", *piece_digests(), "ids")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        with releasing_intermediates() as retain:
            previous_docs, docs = docs, retain(stage(transform(spark, docs, sf_dir)))
        release_materialized(previous_docs)
    return docs
