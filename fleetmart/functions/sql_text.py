"""Helpers for expressions over hundreds of columns.

These expressions are built as SQL strings, which need a single JVM call instead of one call
per operator.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow the planner's stack."""
    terms = list(conditions) or ["false"]
    mid = len(terms) // 2
    return (
        f"({any_of(terms[:mid])} OR {any_of(terms[mid:])})" if mid else f"({terms[0]})"
    )
