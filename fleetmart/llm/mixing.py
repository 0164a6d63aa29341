"""Resample sources to target mixture weights using only DataFrame operations.

Each source gets a target word count, and its sampling rate is that target divided by its actual word
count. A document is emitted floor(rate) times, plus once more if its hash falls below the fractional
part of the rate. Texts are shuffled by source only when there are too many sources to broadcast, in
which case adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetmart.errors import ValidationError
from fleetmart.llm.documents import text_or_empty
from fleetmart.llm.tasks import unused_column_name
from fleetmart.llm.words import WORD
from fleetmart.operators.merge import null_safe_join
from fleetmart.operators.ranking import rank_all
from fleetmart.sources.workspace import materialize, materialized

_TARGET_TOLERANCE = 0.02


def build_mix_plan(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: float = 3,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Return one row per source: ``source``, ``source_size`` (in words), ``weight``, ``target``, ``rate`` and ``seed``.

    ``weights`` are assigned round-robin to the sources in code point order, nulls last, and ``share``
    of the total word count is allocated in proportion to them. Each target is capped at ``max_repeats``
    times the source's size, and the excess is redistributed until no source exceeds its cap. A source
    with no words gets rate 0.

    Sampling a source with few documents can miss its target widely, so each source uses the first of
    the ``seeds`` that comes within 2 percent, or else the closest. Pass one seed to disable this search.
    """
    if not (weights and seeds) or min(weights) <= 0 or min(share, max_repeats) < 0:
        raise ValidationError(
            "A mix needs positive weights, a seed, and a share and repeats that are not negative."
        )
    projected = documents.select(
        col("source").cast("string"),
        _size().alias("size"),
        _document_hash().alias("identity"),
    )
    with materialized(projected) as doc_sizes, materialized(
        _weighted_sources(doc_sizes, weights)
    ) as sources:
        rates = sources.withColumn(
            "target",
            _target_word_count(sources, share, col("source_size") * float(max_repeats)),
        )
        rates = rates.withColumn(
            "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
        )
        doc_rates = null_safe_join(doc_sizes, rates, ["source"])
        return materialize(
            doc_rates.groupBy(rates.columns).agg(_select_best_seed(seeds).alias("seed"))
        )


def with_copy_counts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's ``size`` and number of ``copies``, and its source's ``source_size`` and ``target``.

    A null text has size 0, and the join on source is null-safe. Sources missing from the plan get zero
    copies. Sampling depends only on the plan, id and text, so reruns and duplicate rows get the same counts.
    """
    plan_col_name = unused_column_name(documents)
    source_plan = col(plan_col_name)
    joined = documents.join(
        plan.select(struct("*").alias(plan_col_name)),
        col("source").cast("string").eqNullSafe(source_plan["source"]),
        "left",
    )
    return joined.withColumns(
        {
            "size": _size(),
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": _sample_copy_count(
                coalesce(source_plan["rate"], lit(0.0)),
                source_plan["seed"],
                _document_hash(),
            ),
        }
    ).drop(plan_col_name)


def mix_sources(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row according to ``with_copy_counts``, preserving all columns."""
    packed = documents.select("doc_id", "source", "text", struct("*").alias("whole"))
    repeats = explode(array_repeat(lit(0), col("copies")))
    return with_copy_counts(packed, plan).select("whole", repeats).select("whole.*")


def _size() -> Column:
    return size(regexp_extract_all(text_or_empty(), lit(WORD), 0)).cast("long")


def _document_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def _sample_copy_count(rate: Column, seed: Column, doc_hash: Column) -> Column:
    uniform_draw = (
        shiftrightunsigned(xxhash64(seed.cast("long"), doc_hash), 11) / 2.0**53
    )
    return (floor(rate) + (uniform_draw < rate % 1).cast("int")).cast("int")


def _select_best_seed(seeds: Sequence[int]) -> Column:
    """Build a per-source aggregate that selects the first seed within tolerance of the target, or else the closest."""
    candidates = []
    for position, seed in enumerate(lit(seed).cast("long") for seed in seeds):
        sampled_words = F.sum(
            col("size") * _sample_copy_count(col("rate"), seed, col("identity"))
        )
        error = greatest(
            F.abs(sampled_words - col("target")), _TARGET_TOLERANCE * col("target")
        )
        candidates.append(
            struct(
                error.alias("miss"), lit(position).alias("place"), seed.alias("seed")
            )
        )
    return array_min(array(*candidates))["seed"]


def _weighted_sources(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_all(totals, [], [asc_nulls_last("source")], "place", "sources")
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", "source_size", weight.alias("weight"))


def _target_word_count(sources: DataFrame, share: float, cap: Column) -> Column:
    """Allocate targets by water-filling until no more sources reach their cap. Only sums are collected."""
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return cap
        remaining_words = share * total_words - capped_words
        if remaining_words / uncapped_weight <= words_per_weight:
            return least(cap, col("weight") * remaining_words / uncapped_weight)
        words_per_weight = remaining_words / uncapped_weight
