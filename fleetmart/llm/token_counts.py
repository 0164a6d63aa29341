"""Exact token counts for every prefix of a text, so token budgets can be checked without re-encoding.

Each batch of texts is normalised and split into words with array operations. ``prefix_bpe`` counts
the tokens in every prefix of each distinct word, and a cumulative sum over the words gives the count
for every prefix of each text. No shuffle is required.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    nullif,
    reverse,
    size,
    transform,
)
from tokenizers import Tokenizer

from fleetmart.errors import ValidationError
from fleetmart.llm.arrays import (
    as_binary,
    flatten_bytes,
    offsets_from_sizes,
    concat_ranges,
    true_runs,
)
from fleetmart.llm.prefix_bpe import PrefixCounter
from fleetmart.llm.tasks import with_computed_columns

# The normalisers and pre-tokenizer pattern that a supported tokenizer must use.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
# Combining marks and Hangul vowels and finals, which NFC may compose with the preceding character.
_COMBINING = regex.compile(r"[\p{M}\u1160-\u11ff]")
_CHARS_AT_ONCE = 3 << 20
_UNSEEN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)


class WordBpe:
    """A lowercasing BPE tokenizer with an end-of-word suffix, loaded from a ``tokenizers`` JSON file.

    The library is only used to look up how each character is normalised and pre-tokenized, so that
    both implementations follow the same Unicode version.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text("utf-8")
        match json.loads(self._definition):
            case {
                "normalizer": {"normalizers": normalizers},
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
                "model": {"type": "BPE", "end_of_word_suffix": str(), "dropout": None},
                "added_tokens": added_tokens,
            } if (normalizers, pattern) == (_NORMALIZERS, _WORD_PATTERN) and not any(
                token["normalized"] or token["single_word"] for token in added_tokens
            ):
                special_tokens = sorted(
                    (token["content"] for token in added_tokens), key=len, reverse=True
                )
                self._special = regex.compile(
                    f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
                )
            case _:
                raise ValidationError(
                    f"{tokenizer_file} is not a lower-casing byte-pair tokenizer with word ends."
                )

    @cached_property
    def _counter(self) -> PrefixCounter:
        model = json.loads(self._definition)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return PrefixCounter(merges, model["end_of_word_suffix"])

    @cached_property
    def _alphabet(self) -> _Alphabet:
        return _Alphabet(Tokenizer.from_str(self._definition))

    def __getstate__(self) -> dict:
        """Exclude the cached lookup tables from pickling; each worker rebuilds them."""
        return {"_definition": self._definition, "_special": self._special}

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token counts of the first 0, 1, 2, ... code points of each text.

        A character that normalisation composes with the following combining marks is never split
        from them: positions inside the sequence get the count of the complete sequence.
        """
        # Tokenization restarts after a special token, so insert a temporary space as a word boundary.
        segments, special_lengths = [], []
        for text in texts:
            parts = [*self._special.split(text), ""]
            segments += [
                plain + special for plain, special in zip(parts[::2], parts[1::2])
            ]
            special_lengths += map(len, parts[1::2])
        ends = np.cumsum([len(segment) + 1 for segment in segments]) - 1
        deltas = np.concatenate(
            [
                self._gains(_code_points(chunk))
                for chunk in _split_at_spaces(" ".join([*segments, ""]))
            ]
        )
        for end, length in zip(ends.tolist(), special_lengths):
            if length:
                deltas[end - 1] += 1 - deltas[end - length : end].sum()
        cumulative_counts = np.cumsum(
            np.insert(np.delete(deltas, ends), 0, 0), dtype=np.int32
        )
        offsets = offsets_from_sizes([len(text) for text in texts]).tolist()
        return [
            cumulative_counts[start : end + 1] - cumulative_counts[start]
            for start, end in pairwise(offsets)
        ]

    def _gains(self, code_points: np.ndarray) -> np.ndarray:
        """Return the token count delta at each code point, which can be negative when it completes a token."""
        normalized, widths = self._alphabet.normalize(code_points)
        char_classes = self._alphabet.kinds(normalized)
        is_start, partial_contractions = _word_starts(normalized, char_classes)
        non_space_indices = np.flatnonzero(char_classes != _SPACE)
        utf8_bytes = np.frombuffer(
            normalized[non_space_indices].tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        char_offsets = np.append(
            np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
        )
        words = as_binary(
            utf8_bytes, char_offsets[np.append(is_start[non_space_indices], True)]
        ).dictionary_encode()

        distinct_word_bytes, word_offsets = flatten_bytes(words.dictionary)
        counts = self._counter.counts(distinct_word_bytes, word_offsets)
        counts_by_byte = flatten_bytes(
            as_binary(counts, word_offsets).take(words.indices)
        )[0].view(np.int32)
        word_prefix_counts = np.zeros(len(normalized), np.int32)
        word_prefix_counts[non_space_indices] = counts_by_byte[char_offsets[1:] - 1]
        # Without its last letter, a contraction is tokenized as two single-byte words.
        word_prefix_counts[partial_contractions] = 2
        deltas = word_prefix_counts.copy()
        deltas[1:] -= word_prefix_counts[:-1] * ~is_start[1:]
        return (
            deltas
            if widths is None
            else np.diff(offsets_from_sizes(deltas)[offsets_from_sizes(widths)])
        )


def count_tokens(
    documents_df: DataFrame,
    tokenizer: WordBpe,
    budget: int = 2048,
    with_prefixes: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and ``fitting_chars`` (the length of the longest prefix within ``budget``).

    Counts match the ``tokenizers`` library with no special tokens added; a special token that appears
    in the text counts as one token. ``with_prefixes`` also adds ``prefix_tokens``, the count at every
    prefix length from 0, so ``longest_prefix_within_budget`` can evaluate other budgets. Null text is
    treated as empty, and each row is counted independently.
    """
    if budget < 0:
        raise ValidationError("The budget must not be negative.")
    broadcast_tokenizer = documents_df.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch(texts: pa.StringArray) -> Sequence:
        prefix_counts = broadcast_tokenizer.value.prefix_counts(texts.to_pylist())
        totals = np.array([counts[-1] for counts in prefix_counts])
        columns = [
            totals,
            totals > budget,
            [np.flatnonzero(counts <= budget)[-1] for counts in prefix_counts],
        ]
        return [*columns, prefix_counts] if with_prefixes else columns

    schema = (
        "n_tokens long, over_limit boolean, fitting_chars long"
        + ", prefix_tokens array<int>" * with_prefixes
    )
    return with_computed_columns(documents_df, col("text"), schema, count_batch)


def longest_prefix_within_budget(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget``.

    Token counts can decrease as a word completes, so the array is searched from the end.
    """
    within_budget = transform(reverse(prefix_tokens), lambda count: count <= budget)
    return size(prefix_tokens) - nullif(array_position(within_budget, True), lit(0))


class _Alphabet:
    """Lazily populated lookup tables of each code point's normalised form and character class."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalized = lru_cache(1 << 16)(tokenizer.normalizer.normalize_str)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self._normal = np.zeros(sys.maxunicode + 1, np.uint32)
        self._combining, self._irregular = np.zeros((2, sys.maxunicode + 1), bool)

    def kinds(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        unseen_indices = np.flatnonzero(char_classes == _UNSEEN)
        for code in np.unique(code_points[unseen_indices]).tolist():
            self._learn(code)
        char_classes[unseen_indices] = self._kinds[code_points[unseen_indices]]
        return char_classes

    def normalize(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the normalised code points and the output length per input, or None if all map one-to-one."""
        char_classes = self.kinds(codes)
        normalized = self._normal.take(codes)
        is_irregular = self._irregular.take(codes)
        if not is_irregular.any():
            return normalized, None
        is_combining = self._combining[codes]
        is_combining[0], is_combining[1:] = False, is_combining[1:] & (
            char_classes[:-1] != _SPACE
        )
        ends = np.arange(1, len(codes) + 1)
        mark_starts, mark_ends = true_runs(is_combining)
        is_irregular[mark_starts - 1], ends[mark_starts - 1] = True, mark_ends
        starts = np.flatnonzero(is_irregular & ~is_combining)
        text = codes.tobytes().decode("utf-32-le")
        clusters = [
            self._normalized(text[start:end])
            for start, end in zip(starts.tolist(), ends[starts].tolist())
        ]
        sizes = np.array([len(cluster) for cluster in clusters])
        spans = ends[starts] - starts
        charwise_text = normalized.tobytes().decode("utf-32-le")
        changed = [
            charwise_text[start : start + span] != new
            for start, span, new in zip(starts, spans, clusters)
        ]

        widths = np.ones(len(codes), np.int64)
        widths[concat_ranges(starts[changed], spans[changed])] = 0
        widths[starts[changed]] = sizes[changed]
        normalized = np.repeat(normalized, widths)
        normalized[concat_ranges(offsets_from_sizes(widths)[starts], sizes)] = (
            _code_points("".join(clusters))
        )
        return normalized, widths

    def _learn(self, code: int) -> None:
        character = chr(code)
        normalized = self._normalized(character)
        self._normal[code] = ord(normalized[0])
        self._combining[code] = bool(_COMBINING.match(character))
        self._irregular[code] = self._combining[code] or len(normalized) != 1
        if not self._split(character):
            self._kinds[code] = _SPACE
        elif len(self._split(f"a{character}")) == 1:
            self._kinds[code] = _LETTER
        else:
            self._kinds[code] = (
                _OTHER if len(self._split(f"!{character}")) == 1 else _DIGIT
            )


def _word_starts(
    code_points: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of word and whitespace-run starts, and the middle indices of three-character contractions."""
    is_start = char_classes == _DIGIT
    is_start[0], is_start[1:] = True, is_start[1:] | (
        char_classes[1:] != char_classes[:-1]
    )
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    middle_indices = []
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction):
            matches = matches[
                code_points.take(matches + offset, mode="clip") == ord(letter)
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        if len(contraction) == 3:
            middle_indices.append(matches + 1)
    return is_start, np.concatenate(middle_indices)


def _split_at_spaces(text: str) -> Iterator[str]:
    """Split space-terminated text into space-terminated chunks to limit memory use on very long inputs."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + _CHARS_AT_ONCE) + 1 or len(text)
        yield text[start:end]
        start = end


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
