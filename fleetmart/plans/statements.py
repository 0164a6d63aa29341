"""Reference implementations of the jobs in plain DuckDB SQL over the source tables.

The tests validate the Spark jobs against these independent definitions. Each ``.sql`` file
contains one SELECT and may declare dependencies on other statements in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by file stem, with their dependencies inlined as CTEs."""
    paths = [
        path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    ]
    sql_by_name = {path.stem: path.read_text("utf-8") for path in paths}

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)", sql_by_name[name], re.MULTILINE)),
        )
        return [
            *dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in resolve_dependencies(direct_dep)
            ),
            name,
        ]

    def build_standalone_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_standalone_query(name) for name in sql_by_name}
