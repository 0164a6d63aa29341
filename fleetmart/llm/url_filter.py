"""Match URLs against allow and block rules stored in a sorted digest array, without shuffling the pages."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    size,
    split,
    translate,
)

from fleetmart.errors import ValidationError
from fleetmart.llm.digest_array import NOT_FOUND, DigestArray
from fleetmart.llm.tasks import with_computed_columns

VERDICTS = ("allow", "block")
_HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_URLS_PER_BATCH = 2048


@dataclass(frozen=True)
class UrlRules:
    """URL rules keyed by host + path. Lookups are limited to the rules' maximum domain depth and path lengths."""

    blocked: DigestArray
    most_labels: int
    path_lengths: tuple[int, ...]

    @classmethod
    def build(cls, rules_df: DataFrame, **limits: int) -> UrlRules:
        """Index rows of ``host``, ``path`` and ``verdict``, passing ``limits`` to ``DigestArray.build``.

        A null path defaults to ``/``. If a rule has conflicting verdicts, block takes precedence.
        """
        host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
        path = coalesce("path", lit("/"))
        is_valid = (
            host.rlike(r"\A[^/?#]+\z")
            & path.startswith("/")
            & col("verdict").isin(*VERDICTS)
        )
        invalid_count, max_labels, path_lengths = rules_df.agg(
            count_if(~is_valid.eqNullSafe(True)),
            F.max(size(split(host, r"\."))),
            collect_set(F.length(path)),
        ).first()
        if invalid_count:
            raise ValidationError(
                f"{invalid_count} rules lack a host, a path that starts with / or a verdict in {VERDICTS}."
            )
        entries_df = rules_df.groupBy(concat(host, path).alias("key")).agg(
            F.max(col("verdict") == "block").alias("flag")
        )
        return cls(
            DigestArray.build(entries_df, **limits),
            max_labels or 0,
            tuple(sorted(path_lengths)),
        )

    def longest_fits(
        self, parsed_urls: Sequence[tuple[str, str]]
    ) -> list[tuple[str, str] | None]:
        """Return the longest matching rule and its verdict for each (host, path), or None if no rule matches."""
        candidates = [
            (url_index, key)
            for url_index, parts in enumerate(parsed_urls)
            for key in self._keys(*parts)
        ]
        flags = self.blocked.look_up([key for _, key in candidates])
        matches = [None] * len(parsed_urls)
        for hit in np.flatnonzero(flags != NOT_FOUND):
            url_index, key = candidates[hit]
            if not matches[url_index] or len(key) > len(matches[url_index][0]):
                matches[url_index] = key, VERDICTS[flags[hit]]
        return matches

    def _keys(self, host: str, path: str) -> Iterator[str]:
        labels = host.split(".")
        prefixes = [
            path[:length] for length in self.path_lengths if length <= len(path)
        ]
        for depth in range(min(len(labels), self.most_labels), 0, -1):
            domain = ".".join(labels[-depth:])
            yield from (domain + prefix for prefix in prefixes)


def apply_url_rules(
    df: DataFrame, rules: UrlRules, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased; the path follows up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties broken by the longer host. If none matches, the rule
    is null and the verdict is ``default``. Each row is evaluated independently.
    """
    if default not in VERDICTS:
        raise ValidationError(f"The default verdict must be one of {VERDICTS}.")

    def match_urls(urls: pa.StringArray) -> Sequence:
        parsed_urls, matches = [
            _parse_host_and_path(url) for url in urls.to_pylist()
        ], []
        for start in range(0, len(parsed_urls), _URLS_PER_BATCH):
            matches += rules.longest_fits(parsed_urls[start : start + _URLS_PER_BATCH])
        return *zip(*parsed_urls), *zip(
            *(match or (None, default) for match in matches)
        )

    return with_computed_columns(
        df,
        col("url"),
        "host string, path string, rule string, verdict string",
        match_urls,
    )


def _parse_host_and_path(url: str) -> tuple[str, str]:
    match = _HOST_AND_PATH.search(url)
    return (match[1].translate(_ASCII_LOWER), match[2]) if match else ("", "")
