"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from fleetmart.llm.documents import text_or_empty
from fleetmart.llm.exact_dedup import exact_duplicates
from fleetmart.llm.jaccard_join import cluster_near_duplicates
from fleetmart.llm.language_id import fit_language_model, identify_languages
from fleetmart.llm.mixing import build_mix_plan, with_copy_counts
from fleetmart.llm.neighbours import nearest_neighbours
from fleetmart.llm.personal_data import PII_TYPES, find_personal_data
from fleetmart.llm.piece_encoding import PieceModel, encode_pieces
from fleetmart.llm.substring_dedup import remove_repeated_windows
from fleetmart.llm.token_counts import WordBpe, count_tokens
from fleetmart.llm.url_filter import UrlRules, apply_url_rules
from fleetmart.sources.relations import (
    read_table,
    create_small_dataframe,
    repartition_small_scan,
)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return each document's word counts and a hash of its remaining text."""
    return remove_repeated_windows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep from each group."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("text_key")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicable URL rule and verdict for each page. URLs that match no rule are allowed."""
    rules = UrlRules.build(
        create_small_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus span counts and a hash for the always-reported types."""
    base_types = [pii.name for pii in PII_TYPES if pii.always]

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ),
        sha2(format_spans(filter_spans(*base_types)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a source mix weighted 5:2:1."""
    documents = read_table(spark, data_dir, "documents")
    return with_copy_counts(documents, build_mix_plan(documents)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "source",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and the number of code points that fit in 2,048 tokens."""
    texts = _read_texts(spark, data_dir).withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    return count_tokens(
        texts, WordBpe(_tokenizer_file(tokenizer_dir, WORD_TOKENIZER)), budget=2048
    ).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents are held out from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return hashes of each document's SentencePiece ids (including EOS) and of their decoded text."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir),
        load_piece_model(tokenizer_dir),
        add_end=True,
        with_decoded=True,
    )
    return encoded.select("doc_id", *piece_digests())


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel(_tokenizer_file(tokenizer_dir, PIECE_TOKENIZER))


def piece_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ["doc_id"]
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
