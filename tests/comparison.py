"""Helpers for comparing Spark results with reference SQL results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in float_columns:
            values_match = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            values_match = pc.fill_null(pc.equal(left, right), True).to_numpy()
        matches = values_match & pc.equal(left.is_null(), right.is_null()).to_numpy()
        if not matches.all():
            row_index = int(np.argmin(matches))
            key = (
                actual.slice(row_index, 1)
                .select(actual.column_names[:4])
                .to_pylist()[0]
            )
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, as at {key}: {left[row_index]} is not {right[row_index]}"
            )


def collect_row_counts(df, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of row tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    )


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
