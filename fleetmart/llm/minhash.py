"""Shingle sets, MinHash signatures, and task-local pruning and verification of candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from fleetmart.llm.arrays import offsets_from_sizes, run_starts
from fleetmart.llm.tasks import split_by_size
from fleetmart.llm.words import Words, window_hashes

# A band is four 16-bit MinHash values packed into one 64-bit key.
BAND_VALUES = 4
BANDS_PER_STEP = 8
_CACHED_SHINGLES = 1 << 15
_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.StringArray, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Too-short texts yield one, or none if wordless."""
    words = Words(texts)
    hashes = words.hashes()
    shingles = window_hashes(hashes, shingle_words)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            sets.append(sorted_shingles[run_starts(sorted_shingles)])
        else:
            sets.append(
                window_hashes(hashes[start:end], max(end - start, 1))
                + np.uint64(end - start)
            )
    return sets


def minhash_signatures(sets: Sequence[np.ndarray], num_bands: int) -> np.ndarray:
    """Return one row of band keys per set, packed from the low 16 bits of its minimum hash under each permutation."""
    factors, shifts = np.random.default_rng(0).integers(
        0, 1 << 32, (2, num_bands * BAND_VALUES), np.uint32
    )
    permutations = list(zip(factors | 1, shifts))
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty_idx = np.flatnonzero(sizes)
    min_hashes = np.zeros((len(permutations), len(sets)), np.uint32)
    for start, end in split_by_size(sizes[non_empty_idx], _CACHED_SHINGLES):
        batch = non_empty_idx[start:end]
        values, starts = (
            np.concatenate([sets[i] for i in batch]).astype(np.uint32),
            offsets_from_sizes(sizes[batch])[:-1],
        )
        min_hashes[:, batch] = [
            np.minimum.reduceat(values * factor + shift, starts)
            for factor, shift in permutations
        ]
    return min_hashes.T.astype("<u2", order="C").view("<i8")


def min_required_matches(
    threshold: Fraction, tolerance: float, num_compared: int
) -> int:
    """Return the minimum number of matches among ``num_compared`` values for a pair to remain a candidate.

    With a uniform prior, m matches give the similarity a Beta(m + 1, num_compared - m + 1) posterior.
    Its mass above the threshold equals P(X <= m) for X ~ Binomial(num_compared + 1, threshold).
    """
    trials = num_compared + 1
    hit_weight = threshold.numerator
    miss_weight = threshold.denominator - threshold.numerator
    tails = accumulate(
        comb(trials, m) * hit_weight**m * miss_weight ** (trials - m)
        for m in range(num_compared)
    )
    return sum(tail / threshold.denominator**trials < tolerance for tail in tails)


def filter_candidate_pairs(
    band_keys: np.ndarray,
    bucket_bands: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs of ``band_keys`` rows that reach ``min_matches`` at each step and collide in no earlier band."""
    pair_bands = bucket_bands[left]
    signatures = band_keys.view(np.uint16)
    # Similar pairs collide in most bands, so checking the first few cheaply removes nearly all duplicate pairs.
    for band in range(BANDS_PER_STEP // 2):
        keys = band_keys[:, band].copy()
        keep_idx = np.flatnonzero((keys[left] != keys[right]) | (pair_bands <= band))
        left = left[keep_idx]
        right = right[keep_idx]
        pair_bands = pair_bands[keep_idx]
    matches = np.zeros(len(left), np.int32)
    for step, required_matches in enumerate(min_matches):
        step_bands = np.arange(step * BANDS_PER_STEP, (step + 1) * BANDS_PER_STEP)
        chunk = signatures[
            :, step_bands[0] * BAND_VALUES : (step_bands[-1] + 1) * BAND_VALUES
        ].copy()
        band_matches = np.bitwise_count(
            (chunk.take(left, axis=0) == chunk.take(right, axis=0)).view(np.uint32)
        ).T.copy()
        matches += band_matches.sum(axis=0, dtype=np.uint8)
        collided_earlier = (
            (band_matches == BAND_VALUES) & (step_bands[:, None] < pair_bands)
        ).any(axis=0)
        keep_idx = np.flatnonzero((matches >= required_matches) & ~collided_earlier)
        left = left[keep_idx]
        right = right[keep_idx]
        pair_bands = pair_bands[keep_idx]
        matches = matches[keep_idx]
    return left, right


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_idx = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    doc_freqs = np.diff(
        np.flatnonzero(run_starts(shingles[order])), append=len(shingles)
    )
    intersections = np.full(
        (len(sets), len(sets)), np.count_nonzero(doc_freqs == len(sets)), np.int32
    )
    is_partly_shared = (doc_freqs > 1) & (doc_freqs < len(sets))
    set_idx = set_idx[np.repeat(is_partly_shared, doc_freqs)]
    doc_freqs = doc_freqs[is_partly_shared]
    offsets = offsets_from_sizes(doc_freqs)
    batch_size = _MATRIX_CELLS // len(sets)
    for start in range(0, len(doc_freqs), batch_size):
        counts = doc_freqs[start : start + batch_size]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[
            set_idx[offsets[start] : offsets[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
