"""Vectorised whitespace tokenization and hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmart.llm.arrays import (
    flatten_bytes,
    offsets_from_sizes,
    concat_ranges,
    true_runs,
)

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"
# The increment and the two multipliers of SplitMix64.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words:
    """A flat index of the words in a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.StringArray):
        # The padding separates the texts and makes an 8-byte read safe from any position in a word.
        self._data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts, " " * 8, "")
        )
        self._starts, self._ends = true_runs(
            (self._data != 0x20) & (self._data - np.uint8(0x09) > 4)
        )
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def text(self, start: int, end: int) -> bytes:
        """Return the text from word ``start`` (inclusive) to word ``end`` (exclusive)."""
        return self._data[self._starts[start] : self._ends[end - 1]].tobytes()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that lies within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing its bit-mixed 8-byte blocks, each salted by position."""
        sizes = self._ends - self._starts
        block_counts = (sizes + 7) >> 3
        block_offsets = offsets_from_sizes(block_counts)
        block_positions = concat_ranges(0, block_counts)
        unaligned_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        blocks = unaligned_view[
            np.repeat(self._starts, block_counts) + 8 * block_positions
        ]
        blocks[block_offsets[1:] - 1] <<= (8 * (-sizes & 7)).astype(np.uint64)
        salts = _mix_bits(
            np.arange(1, block_counts.max(initial=0) + 1, dtype=np.uint64)
            + np.uint64(seed << 32)
        )
        blocks ^= salts[block_positions]
        return _mix_bits(
            np.add.reduceat(_mix_bits(blocks), block_offsets[:-1])
            + sizes.astype(np.uint64)
        )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes by recursively combining its two halves."""
    if window_size == 1:
        return hashes
    shift = window_size // 2
    half_hashes = window_hashes(hashes, window_size - shift)
    return _mix_bits(half_hashes[:-shift] * _GOLDEN + half_hashes[shift:])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value in place."""
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values
