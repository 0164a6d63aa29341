"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample. Inference runs inside the scan tasks and classifies every
byte of every text. A document's probabilities are the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from fleetmart.errors import ValidationError
from fleetmart.llm.arrays import flatten_bytes, offsets_from_sizes
from fleetmart.llm.gru import ByteGru, train
from fleetmart.llm.tasks import with_computed_columns

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_MAX_LANGUAGES = 512


@dataclass(frozen=True)
class LanguageModel:
    """The supported languages and the trained network, which is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteGru | None

    def predict(self, texts: pa.StringArray) -> Sequence:
        """Compute the columns that ``identify_languages`` adds for a batch of texts."""
        is_scorable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        probs = np.zeros(0)
        if is_scorable.any():
            probs = np.clip(
                self.network.label_texts(*flatten_bytes(texts.filter(is_scorable))),
                0,
                1,
            )
            predictions[is_scorable], scores[is_scorable] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        offsets = offsets_from_sizes(is_scorable * len(self.languages)).astype(np.int32)
        keys = labels.take(np.tile(np.arange(len(self.languages)), is_scorable.sum()))
        return (
            labels.take(predictions),
            scores,
            pa.MapArray.from_arrays(offsets, keys, probs.ravel()),
        )


def fit_language_model(
    labelled: DataFrame,
    sample_documents: int = 4000,
    excerpt_chars: int = 1000,
    hidden_size: int | None = None,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in their ``text``.

    The training sample holds at most ``sample_documents`` excerpts of ``excerpt_chars`` characters,
    taken from any position in their texts, with an equal quota per language. Sampling is based on text
    hashes, so the model does not depend on row order or partitioning. ``hidden_size`` is the number of
    hidden units per direction; it defaults to two per language, clamped between 8 and 64.
    """
    valid_df = labelled.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    valid_df = valid_df.filter(col("text").rlike(_LETTER)).withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "text"), 11) / 2.0**53
    )
    lang_stats = (
        valid_df.groupBy("lang")
        .agg(F.count("*"), F.min("draw"))
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > min(_MAX_LANGUAGES, sample_documents):
        raise ValidationError(
            f"A model can learn at most {min(_MAX_LANGUAGES, sample_documents)} languages."
        )
    if not lang_stats:
        return LanguageModel((), None)

    # Approximate each text's rank within its language, so the scan tasks emit little more than the sample.
    ranks = (
        when(col("lang") == lang, (col("draw") - min_draw) * count)
        for lang, count, min_draw in lang_stats
    )
    start = 1 + pmod(
        xxhash64("text"), greatest(length("text") - excerpt_chars + 1, lit(1))
    ).cast("int")
    sample = (
        valid_df.withColumn("rank", coalesce(*ranks))
        .filter(col("rank") < sample_documents / len(lang_stats))
        .select(
            "rank",
            "lang",
            substring("text", start, excerpt_chars).cast("binary").alias("excerpt"),
        )
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(sample_documents)
        .collect()
    )
    languages = sorted({row.lang for row in sample})
    texts = [row.excerpt for row in sample]
    labels = [languages.index(row.lang) for row in sample]
    hidden_size = hidden_size or min(max(2 * len(languages), 8), 64)
    return LanguageModel(
        tuple(languages), train(texts, labels, len(languages), hidden_size, steps, seed)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language ``lang_pred``, its probability ``score``, and all ``lang_probabilities``.

    Only the text column is read. A text that is null or has no letters is labelled ``und`` with score
    0 and no probabilities, as is every text if the model has no languages. Ties go to the language
    that sorts first.
    """
    schema = "lang_pred string, score double, lang_probabilities map<string, double>"
    return with_computed_columns(documents, col("text"), schema, model.predict)


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.45
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least ``min_score``, preserving all columns.

    The default threshold drops low-confidence predictions but keeps bilingual texts. If the model has
    no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER))
    scored_df = identify_languages(
        documents.select("text", struct("*").alias("whole")), model
    )
    return scored_df.filter((col("score") > 0) & (col("score") >= min_score)).select(
        "whole.*"
    )
