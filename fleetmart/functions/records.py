"""Row serialization and hashing: canonical JSON, content digests and comma-separated strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    lower,
    lpad,
    sort_array,
    to_json,
    xxhash64,
)

from fleetmart.functions.nulls import null_flags
from fleetmart.functions.sql_text import sql_literal, quoted


def canonical_json(fields: Mapping[str, str]) -> Column:
    """Serialize string fields (name -> SQL expression) as a JSON object with sorted keys and '' as null.

    The output is deterministic, so its hash can be used for change detection.
    """
    entries = ", ".join(
        f"{sql_literal(name)}, if({sql} = '', NULL, {sql})"
        for name, sql in sorted(fields.items())
    )
    return to_json(expr(f"named_struct({entries})"), {"ignoreNullFields": "false"})


def checksum(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit digest of the values. Spark's hash skips nulls, so their positions are hashed too."""
    return xxhash64(
        null_flags(columns),
        expr(f"xxhash64({seed}, {', '.join(map(quoted, columns))})"),
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit hex digest, wide enough to replace the columns as a grouping key for billions of rows."""
    return lower(
        concat(*(lpad(F.hex(checksum(columns, seed)), 16, "0") for seed in (1, 2)))
    )


def concat_values(columns: Sequence[str]) -> Column:
    """Join the column values with commas, rendering nulls as empty strings."""
    values = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    return array_join(expr(f"array({values})"), ",", "")


def join_sorted_array(values: Column | str) -> Column:
    """Sort an array in ascending order and join it with commas. Return '' for an empty array."""
    return array_join(sort_array(values).cast("array<string>"), ",")
