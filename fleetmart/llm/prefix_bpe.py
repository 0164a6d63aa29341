"""Byte-pair encoding (BPE) token counts for every prefix of a word, using dynamic programming.

Dropping the last token of an encoding gives the encoding of the remaining prefix. A prefix's last
token is therefore the unique token that ends at that position and is compatible with the last
token of the remaining prefix, and its token count is that prefix's count plus one. Each byte
costs a few table lookups, and no prefix is ever encoded in full.

Word-final tokens differ from word-internal ones, so a word's final byte is a separate symbol,
offset by 256. Each prefix is therefore solved twice: as word-internal (open), for longer prefixes
to build on, and as word-final (closed), as if the text ended there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache
from math import inf

import numpy as np

_CLOSED, _SYMBOLS = 256, 512
_MAX_VECTORIZED_LENGTH = 128
_MEMO_BITS = 20
# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    0x100 + i: byte
    for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


class PrefixCounter:
    """BPE token counter for word prefixes. Token ids are sequential: 512 base symbols, then one per merge."""

    def __init__(self, merges: Sequence[Sequence[str]], word_suffix: str):
        def to_symbols(token: str) -> str:
            symbols = token.removesuffix(word_suffix).translate(_CODE_POINT_TO_BYTE)
            return (
                symbols[:-1] + chr(ord(symbols[-1]) + _CLOSED)
                if token.endswith(word_suffix)
                else symbols
            )

        self._parts: list[tuple[int, int] | None] = [None] * _SYMBOLS
        self._merged: dict[tuple[int, int], int] = {}
        vocab = {chr(symbol): symbol for symbol in range(_SYMBOLS)}
        for left, right in (
            (to_symbols(left), to_symbols(right)) for left, right in merges
        ):
            # Skip unreachable merges, whose parts can never be adjacent.
            if (
                left in vocab
                and right in vocab
                and self._stay_apart(vocab[left], vocab[right])
            ):
                vocab[left + right] = self._merged[vocab[left], vocab[right]] = len(
                    self._parts
                )
                self._parts.append((vocab[left], vocab[right]))
        self._no_token = len(self._parts)

        # The automaton state is the longest suffix of the input so far that is a prefix of some token.
        self._beginnings = [
            *dict.fromkeys(
                token[:length] for token in vocab for length in range(len(token) + 1)
            )
        ]
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        self._sizes = np.array([len(token) for token in vocab])
        self._longest = np.array(
            [_longest_suffix_id(prefix, vocab) for prefix in self._beginnings]
        )
        self._shorter = np.array(
            [_longest_suffix_id(token[1:], vocab) for token in vocab]
        )
        self._advance = _Memo(
            lambda state, symbol: _longest_suffix_id(
                self._beginnings[state] + chr(symbol), self._states
            )
        )
        self._can_follow = _Memo(
            lambda left, right: left == self._no_token or self._stay_apart(left, right)
        )

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the token count of its word if the word ended at that byte."""
        lengths = np.diff(offsets)
        closed_counts = np.empty(len(data), np.int32)
        for word_index in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            word_slice = slice(offsets[word_index], offsets[word_index + 1])
            closed_counts[word_slice] = self._counts_alone(data[word_slice].tolist())

        # Each word has one slot per prefix, including the empty prefix.
        last_ids = np.full(len(data) + len(lengths), self._no_token)
        open_counts = np.zeros(len(data) + len(lengths), np.int32)
        word_indices = np.flatnonzero(
            (lengths > 0) & (lengths <= _MAX_VECTORIZED_LENGTH)
        )
        positions = offsets[word_indices]
        states = np.zeros(len(word_indices), np.int64)
        while len(word_indices):
            symbols = data[positions].astype(np.int64)
            slots = positions + word_indices + 1
            token_ids = self._last_tokens(
                self._advance.many(states, symbols + _CLOSED), slots, last_ids
            )
            closed_counts[positions] = open_counts[slots - self._sizes[token_ids]] + 1
            active = np.flatnonzero(positions + 1 < offsets[word_indices + 1])
            word_indices = word_indices[active]
            positions = positions[active] + 1
            slots = slots[active]
            states = self._advance.many(states[active], symbols[active])
            last_ids[slots] = token_ids = self._last_tokens(states, slots, last_ids)
            open_counts[slots] = open_counts[slots - self._sizes[token_ids]] + 1
        return closed_counts

    def _last_tokens(
        self, states: np.ndarray, slots: np.ndarray, last_ids: np.ndarray
    ) -> np.ndarray:
        """Find the last token of each slot's prefix, trying candidates from longest to shortest."""
        token_ids = self._longest[states]
        pending = np.arange(len(states))
        while len(pending):
            candidates = token_ids[pending]
            pending = pending[
                self._can_follow.many(
                    last_ids[slots[pending] - self._sizes[candidates]], candidates
                )
                == 0
            ]
            token_ids[pending] = self._shorter[token_ids[pending]]
        return token_ids

    def _counts_alone(self, word: Sequence[int]) -> list[int]:
        """Run the scalar version of the recurrence, for a word too long to vectorize with others."""
        last_ids, open_counts, closed_counts, state = [self._no_token], [0], [], 0

        def solve_prefix(state: int) -> tuple[int, int]:
            token_id = self._longest.item(state)
            while not self._can_follow.one(
                last_ids[-self._sizes.item(token_id)], token_id
            ):
                token_id = self._shorter.item(token_id)
            return token_id, open_counts[-self._sizes.item(token_id)] + 1

        for symbol in word:
            closed_counts.append(
                solve_prefix(self._advance.one(state, symbol + _CLOSED))[1]
            )
            state = self._advance.one(state, symbol)
            token_id, count = solve_prefix(state)
            last_ids.append(token_id)
            open_counts.append(count)
        return closed_counts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Their merges are undone in reverse order. At each step, the pair at the boundary must not have
        a merge that applies before the one that consumes either part. Ties go to the leftmost merge.
        """
        rank_limit = inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if max(left, right) < _SYMBOLS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class _Memo:
    """A memoized function of two small integers, with bounded caches for scalar and vectorized calls."""

    def __init__(self, func: Callable[[int, int], int]):
        self.one = lru_cache(1 << 16)(func)
        self._keys = np.full(1 << _MEMO_BITS, -1)
        self._values = np.zeros(1 << _MEMO_BITS, np.int64)

    def many(self, first_args: np.ndarray, second_args: np.ndarray) -> np.ndarray:
        keys = first_args << 32 | second_args
        slots = self._slots(keys)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = np.array(
                [self.one(*divmod(key, 1 << 32)) for key in new_keys.tolist()], np.int64
            )
            values[misses] = results[inverse]
            slots, first_indices = np.unique(self._slots(new_keys), return_index=True)
            self._keys[slots], self._values[slots] = (
                new_keys[first_indices],
                results[first_indices],
            )
        return values

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)


def _longest_suffix_id(symbols: str, id_lookup: dict[str, int]) -> int:
    """Return the id of the longest suffix of ``symbols`` in ``id_lookup``, or -1 if there is none."""
    while symbols and symbols not in id_lookup:
        symbols = symbols[1:]
    return id_lookup.get(symbols, -1)
